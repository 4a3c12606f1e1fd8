"""The dashboard extracts: three row-level extracts and the pre-aggregated statistics.

Row-level extracts grow with the input; they are only ever written by
executors, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions import bands
from cardiolens.functions import measures as M

READINGS = (
    "age",
    "gender",
    "chest_pain_type",
    "resting_bp",
    "cholesterol",
    "fasting_blood_sugar",
    "resting_ecg",
    "max_heart_rate",
    "exercise_induced_angina",
    "oldpeak",
    "slope",
    "num_major_vessels",
    "thal",
)


def demographics_extract(patients: DataFrame) -> DataFrame:
    """patient_id, age, gender, age_group and has_disease (the outcome) per patient."""
    return patients.select(
        "patient_id",
        "age",
        "gender",
        bands.age_group("age").alias("age_group"),
        F.col("target").alias("has_disease"),
    )


def risk_factors_extract(patients: DataFrame) -> DataFrame:
    """Readings, flags, the named chest pain category and the outcome per patient."""
    return patients.select(
        "patient_id",
        "age",
        "gender",
        "cholesterol",
        "resting_bp",
        "max_heart_rate",
        "fasting_blood_sugar",
        "exercise_induced_angina",
        bands.chest_pain_category("chest_pain_type").alias("chest_pain_category"),
        F.col("target").alias("has_disease"),
    )


def master_extract(patients: DataFrame) -> DataFrame:
    """Every stored reading plus outcome, age group, cholesterol and blood pressure bands."""
    return patients.select(
        "patient_id",
        *READINGS,
        F.col("target").alias("has_disease"),
        bands.age_group("age").alias("age_group"),
        bands.cholesterol_category("cholesterol").alias("cholesterol_category"),
        bands.bp_category("resting_bp").alias("bp_category"),
    )


STATISTICS_MEASURES = (("avg_cholesterol", "cholesterol"), ("avg_bp", "resting_bp"), ("avg_heart_rate", "max_heart_rate"))


def statistics_partials(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sums and counts behind the statistics extract, per gender and age decade.

    These re-aggregate exactly (add sums and counts), unlike rounded means.
    """
    sums = []
    for _, col in STATISTICS_MEASURES:
        sums += [F.sum(col).alias(f"sum_{col}"), F.count(col).alias(f"n_{col}")]
    return patients.groupBy(*by, "gender", bands.age_decade("age").alias("age_decade")).agg(
        M.patient_count().alias("total_patients"),
        M.disease_count().alias("disease_count"),
        *sums,
    )


def statistics_from_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Final statistics rows from (possibly merged) partials: exact means to 2 decimals."""
    return partials.select(
        *by,
        "gender",
        "age_decade",
        "total_patients",
        "disease_count",
        *[M.rounded_ratio(f"sum_{c}", f"n_{c}", 2).alias(name) for name, c in STATISTICS_MEASURES],
    )


def statistics_extract(patients: DataFrame) -> DataFrame:
    """Patients, cases and mean cholesterol, BP and heart rate per gender and decade, by decade then gender."""
    return statistics_from_partials(statistics_partials(patients)).orderBy("age_decade", "gender")


EXTRACT_NAMES = ("demographics", "risk_factors", "statistics", "master")


def extract_frames(patients: DataFrame) -> dict[str, DataFrame]:
    return {
        "demographics": demographics_extract(patients),
        "risk_factors": risk_factors_extract(patients),
        "statistics": statistics_extract(patients),
        "master": master_extract(patients),
    }


def export_extracts(patients: DataFrame, out_dir: str, parallel: int = 4, replace: bool = False) -> DataFrame:
    """Write the four extracts as header CSVs under ``out_dir`` and return (extract, row_count).

    With ``replace`` each extract replaces its earlier output; otherwise an
    existing extract folder is an error.

    Each count is observed while its file is written, so no extract is read
    twice; the four writes are independent and run as concurrent jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import Observation

    from cardiolens.sources.csv import write_csv

    spark = patients.sparkSession

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, frame = item
        obs = Observation(f"extract_{name}")
        write_csv(frame.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out_dir}/{name}", replace=replace)
        return name, int(obs.get["rows"])

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(write, extract_frames(patients).items()))
    return spark.createDataFrame(counts, "extract STRING, row_count BIGINT")
