"""The seven analysis reports over the patients table, plus sorting and preview.

Each report is a function from the patients DataFrame to a result DataFrame
with the documented columns, planned as scan -> partial aggregate -> exchange
-> final aggregate.  Rows never enter a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions import bands
from cardiolens.functions import measures as M


def share_of_total(count_col: str, by: Sequence[str] = ()) -> Column:
    """The group's count over the sum of counts of its ``by`` partition, as an exact 2-decimal percent.

    Runs on the grouped rows, whose number is bounded by the number of groups,
    so it needs no second scan of the data.
    """
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return M.percent(F.col(count_col), total, 2)


def sort_report(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Order a report by the given keys (use ``F.desc``/``asc_nulls_first`` for direction)."""
    return df.orderBy(*keys)


def disease_distribution(patients: DataFrame) -> DataFrame:
    """Patients per disease status and each status's share of all patients."""
    grouped = patients.groupBy("target").agg(M.patient_count().alias("patient_count"))
    return grouped.select("target", "patient_count", share_of_total("patient_count").alias("percentage"))


def cholesterol_by_age_gender(patients: DataFrame) -> DataFrame:
    """Mean recorded cholesterol and patients per age group and gender.

    Unrecorded cholesterol (0 or null) is left out before grouping, so it also
    lowers the counts.  Sorted by the age group's text, then gender.
    """
    return (
        patients.where(F.col("cholesterol") > 0)
        .groupBy(bands.age_group("age").alias("age_group"), "gender")
        .agg(
            M.exact_mean("cholesterol", 4).alias("avg_cholesterol"),
            M.patient_count().alias("patient_count"),
        )
        .orderBy("age_group", "gender")
    )


def high_risk_patients(patients: DataFrame) -> DataFrame:
    """Patients over 50 with cholesterol above 240 and resting BP above 140, oldest first.

    The three comparisons are plain column predicates, so they reach the Parquet scan.
    """
    return (
        patients.where((F.col("cholesterol") > 240) & (F.col("resting_bp") > 140) & (F.col("age") > 50))
        .select("patient_id", "age", "gender", "cholesterol", "resting_bp", "max_heart_rate", "target")
        .orderBy(F.desc("age"), "patient_id")
    )


def prevalence_by_chest_pain(patients: DataFrame) -> DataFrame:
    """Patients, cases and percent with disease per stored chest pain code, highest rate first."""
    return (
        patients.groupBy("chest_pain_type")
        .agg(
            M.patient_count().alias("total_patients"),
            M.disease_count().alias("with_disease"),
        )
        .withColumn("disease_rate", M.percent("with_disease", "total_patients", 2))
        .orderBy(F.desc("disease_rate"), F.asc_nulls_first("chest_pain_type"))
    )


def angina_by_gender(patients: DataFrame) -> DataFrame:
    """Mean age, patients and cases per exercise angina status and gender."""
    return patients.groupBy("exercise_induced_angina", "gender").agg(
        M.exact_mean("age", 4).alias("avg_age"),
        M.patient_count().alias("patient_count"),
        M.disease_count().alias("disease_count"),
    )


def heart_rate_by_decade(patients: DataFrame) -> DataFrame:
    """Mean, lowest and highest maximum heart rate and patients per age decade."""
    return (
        patients.groupBy(bands.age_decade("age").alias("age_decade"))
        .agg(
            M.exact_mean("max_heart_rate", 4).alias("avg_max_hr"),
            F.min("max_heart_rate").alias("min_max_hr"),
            F.max("max_heart_rate").alias("max_max_hr"),
            M.patient_count().alias("patient_count"),
        )
        .orderBy("age_decade")
    )


def risk_factor_crosstab(patients: DataFrame) -> DataFrame:
    """Patients, cases and mean cholesterol per fasting blood sugar and exercise angina combination.

    Zero cholesterol counts as a value here, unlike in the age and gender report.
    """
    return patients.groupBy("fasting_blood_sugar", "exercise_induced_angina").agg(
        M.patient_count().alias("patient_count"),
        M.disease_count().alias("disease_count"),
        M.exact_mean("cholesterol", 2).alias("avg_cholesterol"),
    )


def preview(df: DataFrame, n: int = 10, order_by: str = "patient_id") -> DataFrame:
    """The first ``n`` rows by ``order_by``, planned as a top-k (TakeOrderedAndProject)."""
    return df.orderBy(order_by).limit(n)
