"""What happens to people after their first exam, and patients stored more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions import bands
from cardiolens.plans.scenarios import utc_month
from cardiolens.schema import READING_COLUMNS


def repeated_patients(patients: DataFrame) -> DataFrame:
    """Patients whose readings all equal those of a patient with a smaller id (two nulls are equal), with the first such id.

    Only combinations that occur twice are joined back, each as one row, so a very common one can be split over tasks.
    """
    readings = F.struct(*READING_COLUMNS).alias("readings")
    rows = patients.select("patient_id", "created_at", readings)
    firsts = rows.groupBy("readings").agg(F.min("patient_id").alias("first_patient_id"), F.count("*").alias("rows"))
    again = rows.join(firsts.where("rows > 1"), "readings").where("patient_id > first_patient_id")
    return again.select("patient_id", "first_patient_id", "created_at")


def _diseased() -> Column:
    return F.coalesce((F.col("target") > 0) & ~F.isnan("target"), F.lit(False))


def cohort_followup(staged: DataFrame) -> DataFrame:
    """Of the people first examined in a month, how many came in each later month, and how many of those had disease.

    Resent copies change none of these counts, so exams are reduced to one row per person and month at once.
    """
    monthly = staged.groupBy("person_id", utc_month("observed_at").alias("month")).agg(F.max(_diseased()).alias("diseased"))
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("person_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    seen = monthly.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count("*").alias("people_seen"), F.count_if("diseased").alias("with_disease")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("people_seen"))).over(Window.partitionBy("cohort_month"))
    return seen.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "people_seen", "with_disease", (F.col("people_seen") / size).alias("return_share")
    )


def disease_free_survival(staged: DataFrame) -> DataFrame:
    """Kaplan-Meier curve per risk tier at the first exam: the share of people still free of disease after so many days.

    Exams without an outcome don't count, and people with disease at their first exam are left out.  The windows run
    over one row per tier and day, whatever the number of people.
    """
    order = F.struct("observed_at", "record_id")
    first = F.struct(_diseased().alias("diseased"), bands.risk_level("cholesterol", "resting_bp").alias("risk_level"))
    people = staged.where(F.col("target").isNotNull() & ~F.isnan("target")).groupBy("person_id").agg(
        F.min_by(first, order).alias("first"),
        F.unix_micros(F.min("observed_at")).alias("start"),
        F.unix_micros(F.max("observed_at")).alias("last"),
        F.unix_micros(F.min(F.when(_diseased(), F.col("observed_at")))).alias("event"),
    )
    days = F.floor((F.coalesce("event", "last") - F.col("start")) / F.lit(86_400_000_000))
    by_day = people.where("not first.diseased").groupBy("first.risk_level", days.alias("days")).agg(
        F.count("*").alias("people"), F.count("event").alias("events")
    )
    level = Window.partitionBy("risk_level")
    at_risk = F.sum("people").over(level.orderBy(F.desc("days")))
    curve = by_day.withColumn("at_risk", at_risk).where("events > 0")
    survival = F.product(1 - F.col("events") / F.col("at_risk")).over(level.orderBy("days"))
    return curve.select("risk_level", "days", "at_risk", "events", survival.alias("survival"))
