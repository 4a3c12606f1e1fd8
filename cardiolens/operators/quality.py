"""Profiling and validation reports.  They count; they never change or drop rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark SQL type, non-null values, plus row and column counts.

    One aggregate over all columns in a single scan; NaN counts as a value.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)]
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_nn{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries), F.col("_rows").alias("row_count")).withColumn(
        "column_count", F.lit(len(fields))
    )


# Documented code domains of the patients table; values outside them are reported.
GENDER_LABELS = ("Male", "Female")
CHEST_PAIN_CODES = (0, 1, 2, 3)
RESTING_ECG_CODES = (0, 1, 2)
MAJOR_VESSEL_COUNTS = (0, 1, 2, 3)
THAL_CODES = (3, 6, 7)
TARGET_VALUES = (0, 1)

DOMAIN_RULES = (
    ("gender", GENDER_LABELS),
    ("chest_pain_type", CHEST_PAIN_CODES),
    ("resting_ecg", RESTING_ECG_CODES),
    ("num_major_vessels", MAJOR_VESSEL_COUNTS),
    ("thal", THAL_CODES),
    ("target", TARGET_VALUES),
)


def domain_violations(patients: DataFrame, key: str = "patient_id") -> DataFrame:
    """Rows breaking each documented domain (nulls break none) and key values held by several rows."""
    per_rule = patients.agg(
        *[F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)).alias(c) for c, allowed in DOMAIN_RULES]
    )
    rules = per_rule.unpivot([], [c for c, _ in DOMAIN_RULES], "rule", "violations")
    repeated = (
        patients.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("violations"))
        .select(F.lit(f"duplicate_{key}").alias("rule"), "violations")
    )
    return rules.unionByName(repeated)
