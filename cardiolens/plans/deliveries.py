"""Feed and arrival monitoring: who sends bad lines, which files arrive twice, how late exams come in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions import measures as M
from cardiolens.operators.lookup import sized_broadcast
from cardiolens.plans import ingest, scenarios
from cardiolens.schema import REASONS

MICROS_PER_DAY = 86_400_000_000


def refusals_by_clinic(feed: DataFrame, clinics: DataFrame) -> DataFrame:
    """Per sending clinic: lines read, refused per reason, loaded, and the refused share.

    Counts are combined per clinic before the shuffle, so a clinic sending a
    large share of the feed is no hot spot.  Clinics missing from the clinic
    table keep their id with a null name.
    """
    assessed = ingest.assess_feed(feed, keep=("clinic_id", "line"))
    per_clinic = assessed.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("lines_read"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.count_if(F.col("reason").isNull()).alias("loaded"),
    )
    names = sized_broadcast(clinics.select("clinic_id", F.trim("clinic_name").alias("clinic_name"), "region"))
    return per_clinic.join(names, "clinic_id", "left").select(
        "clinic_id",
        "clinic_name",
        "region",
        "lines_read",
        *REASONS,
        "loaded",
        M.fraction(F.col("lines_read") - F.col("loaded"), F.col("lines_read")).alias("refused_share"),
    )


def refusals_by_clinic_month(feed: DataFrame, clinics: DataFrame) -> DataFrame:
    """Per sending clinic and UTC month of arrival: lines read and refused, and the refused share.

    Shows whether a sender's files improve after a fix.  Clinics missing from the clinic table have a null name.
    """
    assessed = ingest.assess_feed(feed, keep=("clinic_id", "received_at", "line"))
    counts = assessed.groupBy("clinic_id", scenarios.utc_month("received_at").alias("month")).agg(
        F.count(F.lit(1)).alias("lines_read"), F.count_if(F.col("reason").isNotNull()).alias("lines_refused")
    )
    named = counts.join(sized_broadcast(clinics.select("clinic_id", "clinic_name")), "clinic_id", "left")
    share = (F.col("lines_refused") / F.col("lines_read")).alias("refused_share")
    return named.select("clinic_id", "clinic_name", "month", "lines_read", "lines_refused", share)


def resent_deliveries(feed: DataFrame) -> DataFrame:
    """Files delivered more than once: deliveries, first and last arrival, lines per delivery, days apart.

    A delivery is one (file, arrival time); its lines are counted map-side first.
    """
    deliveries = feed.groupBy("batch_file", "received_at").agg(F.count(F.lit(1)).alias("lines"))
    per_file = deliveries.groupBy("batch_file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min("lines").alias("min_lines"),
        F.max("lines").alias("max_lines"),
    )
    return per_file.where(F.col("deliveries") > 1).withColumn(
        "days_apart",
        (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(float(MICROS_PER_DAY)),
    )


def late_exam_arrivals(staged: DataFrame, late_days: int = 30) -> DataFrame:
    """Per month of examination: exams, exams arriving more than ``late_days`` after the exam, their share,
    and the longest delay in days.  Exams count once per record_id."""
    delay = (F.unix_micros("received_at") - F.unix_micros("observed_at")) / F.lit(float(MICROS_PER_DAY))
    per_month = scenarios.exams(staged).groupBy(scenarios.utc_month("observed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("exams"),
        F.count_if(delay > late_days).alias("late_exams"),
        F.max(delay).alias("max_delay_days"),
    )
    return per_month.withColumn("late_share", M.fraction("late_exams", "exams")).orderBy("month")
