"""The tables behind the dashboard's charts.

Each function takes patient rows (the patients table, or patient rows already
narrowed by a filter) and returns the chart's dataset.  ``by`` names leading
grouping columns, so the same plan computes a dataset for many filter states at
once: pass the filtered rows tagged with ``preset_id`` and ``by=["preset_id"]``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions import bands
from cardiolens.functions import measures as M


def _share(count_col: str, by: Sequence[str]) -> Column:
    total = F.sum(count_col).over(Window.partitionBy(*by))
    return M.percent(F.col(count_col), total, 2)


def kpi_summary(patients: DataFrame, by: Sequence[str] = (), high_risk: Column | None = None) -> DataFrame:
    """Headline numbers: patients, prevalence percent, mean age (1 decimal) and high-risk count.

    High risk defaults to the cohort of the high-risk report (cholesterol > 240,
    BP > 140, age > 50); pass another predicate, such as the 'High Risk' tier,
    to count that instead.  Without ``by`` this is one row even over no rows:
    (0, null, null, 0).
    """
    risky = high_risk if high_risk is not None else bands.is_high_risk("cholesterol", "resting_bp", "age")
    return patients.groupBy(*by).agg(
        M.patient_count().alias("total_patients"),
        M.percent(M.disease_count(), M.patient_count(), 1).alias("disease_prevalence"),
        M.exact_mean("age", 1).alias("avg_age"),
        F.count_if(F.coalesce(risky, F.lit(False))).alias("high_risk_patients"),
    )


def prevalence_by_age_group(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Patients per age group and disease label ('Yes'/'No')."""
    return patients.groupBy(
        *by, bands.age_group("age").alias("age_group"), bands.disease_label("target").alias("has_disease")
    ).agg(M.patient_count().alias("patient_count"))


def cholesterol_histogram(patients: DataFrame, by: Sequence[str] = (), width: int = 20) -> DataFrame:
    """Patients per cholesterol bin and category; width 20 puts the 200 and 240 edges on bin starts."""
    return patients.groupBy(
        *by,
        bands.value_bin("cholesterol", width).alias("bin_start"),
        bands.cholesterol_category("cholesterol").alias("cholesterol_category"),
    ).agg(M.patient_count().alias("patient_count"))


def risk_heatmap(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unrounded disease rate and patients per age group and cholesterol category."""
    return patients.groupBy(
        *by,
        bands.age_group("age").alias("age_group"),
        bands.cholesterol_category("cholesterol").alias("cholesterol_category"),
    ).agg(
        M.fraction(M.disease_count(), M.patient_count()).alias("disease_rate"),
        M.patient_count().alias("patient_count"),
    )


def gender_share(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Patients per gender and their percent of all patients."""
    grouped = patients.groupBy(*by, "gender").agg(M.patient_count().alias("patient_count"))
    return grouped.select(*by, "gender", "patient_count", _share("patient_count", by).alias("percentage"))


def disease_by_gender(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cases per gender and their percent of all cases; null percent when there is no case."""
    grouped = patients.groupBy(*by, "gender").agg(M.disease_count().alias("disease_count"))
    return grouped.select(*by, "gender", "disease_count", _share("disease_count", by).alias("percentage"))


def bp_vs_heart_rate(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One scatter point per patient: resting BP, maximum heart rate, outcome and age."""
    return patients.select(
        *by, "patient_id", "resting_bp", "max_heart_rate", F.col("target").alias("has_disease"), "age"
    )


def disease_trend_by_age(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cases at each year of age, per gender (0 where an age has no case)."""
    return patients.groupBy(*by, "gender", "age").agg(M.disease_count().alias("disease_count"))


def trend_line(points: DataFrame, x: str, y: str, keys: Sequence[str]) -> DataFrame:
    """Least-squares line y = intercept + slope * x and squared Pearson r per group of points.

    slope and intercept are null with fewer than two distinct x; r2 is null when
    x or y is constant.  Computed from population moments, so a constant column
    gives null rather than an error.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    return points.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.covar_pop(xs, ys).alias("_cov"),
        F.var_pop(xs).alias("_vx"),
        F.var_pop(ys).alias("_vy"),
    ).select(
        *keys,
        "n_points",
        "slope",
        "intercept",
        F.when(
            (F.col("_vx") > 0) & (F.col("_vy") > 0),
            F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy")),
        ).alias("r2"),
    )


def disease_trend_line(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per gender, the least-squares line through the cases-by-age points, each age weighted once."""
    points = disease_trend_by_age(patients, by)
    return trend_line(points, "age", "disease_count", [*by, "gender"])


def chest_pain_breakdown(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Patients per named chest pain category and disease label."""
    return patients.groupBy(
        *by,
        bands.chest_pain_category("chest_pain_type").alias("chest_pain_category"),
        bands.disease_label("target").alias("has_disease"),
    ).agg(M.patient_count().alias("patient_count"))


def _story_dimensions() -> list[tuple[str, str, Column]]:
    return [
        ("overview", "all", F.lit("All")),
        ("risk_factors", "cholesterol_category", bands.cholesterol_category("cholesterol")),
        ("risk_factors", "bp_category", bands.bp_category("resting_bp")),
        ("risk_factors", "fasting_blood_sugar", bands.yes_no("fasting_blood_sugar")),
        ("demographics", "age_group", bands.age_group("age")),
        ("demographics", "gender", F.col("gender")),
        ("clinical_indicators", "chest_pain_category", bands.chest_pain_category("chest_pain_type")),
        ("clinical_indicators", "exercise_induced_angina", bands.yes_no("exercise_induced_angina")),
    ]


def story_summary(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Patients, cases and unrounded rate per story scene, dimension and value, in one scan.

    Patients are counted by all labels together first, which leaves a few thousand groups at most; only these are
    expanded into one (scene, dimension, value) entry per dimension and summed.
    """
    dimensions = [(scene, dim, value.cast("string")) for scene, dim, value in _story_dimensions()]
    labels = [f"_{dim}" for _, dim, _ in dimensions]
    counted = patients.groupBy(*by, *(value.alias(name) for name, (_, _, value) in zip(labels, dimensions, strict=True))).agg(
        M.patient_count().alias("patients"), M.disease_count().alias("cases")
    )
    entries = F.array(
        *[
            F.struct(F.lit(scene).alias("scene"), F.lit(dim).alias("dimension"), F.col(name).alias("value"))
            for name, (scene, dim, _) in zip(labels, dimensions, strict=True)
        ]
    )
    expanded = counted.select(*by, "patients", "cases", F.inline(entries))
    return expanded.groupBy(*by, "scene", "dimension", "value").agg(
        F.sum("patients").alias("patient_count"),
        F.sum("cases").alias("disease_count"),
    ).withColumn("disease_rate", M.fraction("disease_count", "patient_count"))


def patient_labels(patients: DataFrame) -> DataFrame:
    """Every dashboard label of each patient."""
    return patients.select(
        "patient_id",
        bands.age_group("age").alias("age_group"),
        bands.age_category("age").alias("age_category"),
        bands.age_decade("age").alias("age_decade"),
        bands.chest_pain_category("chest_pain_type").alias("chest_pain_category"),
        bands.cholesterol_category("cholesterol").alias("cholesterol_category"),
        bands.bp_category("resting_bp").alias("bp_category"),
        bands.risk_level("cholesterol", "resting_bp").alias("risk_level"),
        bands.value_bin("cholesterol", 20).alias("cholesterol_bin"),
        bands.disease_label("target").alias("disease_label"),
    )


def risk_tier_distribution(patients: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Patients, cases and unrounded disease rate per risk tier."""
    return (
        patients.groupBy(*by, bands.risk_level("cholesterol", "resting_bp").alias("risk_level"))
        .agg(M.patient_count().alias("patient_count"), M.disease_count().alias("disease_count"))
        .withColumn("disease_rate", M.fraction("disease_count", "patient_count"))
    )


# The dashboard's datasets, in the order they are refreshed.
DATASETS = (
    "kpi_summary",
    "prevalence_by_age_group",
    "cholesterol_histogram",
    "risk_heatmap",
    "gender_share",
    "disease_by_gender",
    "bp_vs_heart_rate",
    "disease_trend_by_age",
    "disease_trend_line",
    "chest_pain_breakdown",
    "story_summary",
)


def build_dataset(name: str, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The named dashboard dataset over ``rows``, grouped additionally by ``by``."""
    builders = {
        "bp_vs_heart_rate": bp_vs_heart_rate,
        "kpi_summary": kpi_summary,
        "prevalence_by_age_group": prevalence_by_age_group,
        "cholesterol_histogram": cholesterol_histogram,
        "risk_heatmap": risk_heatmap,
        "gender_share": gender_share,
        "disease_by_gender": disease_by_gender,
        "disease_trend_by_age": disease_trend_by_age,
        "disease_trend_line": disease_trend_line,
        "chest_pain_breakdown": chest_pain_breakdown,
        "story_summary": story_summary,
    }
    return builders[name](rows, by)
