"""Scenario analyses over the staged exam records.

An exam is a staged row counted once per ``record_id`` (resent copies are
identical, so any copy stands for the record).  A usable exam has age, target
and gender (0 or 1) present; a case is an exam whose severity is above 0.
Rates here are unrounded fractions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.functions import bands
from cardiolens.functions import measures as M
from cardiolens.operators.lookup import sized_broadcast
from cardiolens.operators.neighbours import with_previous


def exams(staged: DataFrame) -> DataFrame:
    """One row per record_id.  Deduplication aggregates map-side first, so a record
    resent many times never concentrates in one task."""
    return staged.dropDuplicates(["record_id"])


def usable(staged: DataFrame) -> Column:
    present = [F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in ("age", "target", "gender")]
    return present[0] & present[1] & present[2] & F.col("gender").isin(0.0, 1.0)


def usable_exams(staged: DataFrame) -> DataFrame:
    """Usable exams, counted once per record_id; the filter runs before the deduplication shuffle."""
    return exams(staged.where(usable(staged)))


def is_case() -> Column:
    return F.col("target") > 0


def _rates() -> list[Column]:
    """Exams and cases of a group."""
    return [
        F.count(F.lit(1)).alias("exams"),
        F.count_if(is_case()).alias("cases"),
    ]


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn("disease_rate", M.fraction("cases", "exams"))


def segment_labels() -> dict[str, Column]:
    """The default segment dimensions: age group (of the rounded age), gender, BMI class,
    cholesterol status and smoking as stored."""
    return {
        "age_group": bands.age_group(F.round("age")),
        "gender": bands.gender_label("gender"),
        "bmi_category": bands.bmi_category("bmi"),
        "cholesterol_status": bands.cholesterol_status("cholesterol"),
        "smoker": F.col("smoker"),
    }


def risk_segments(staged: DataFrame, min_size: int = 30, dims: dict[str, Column] | None = None) -> DataFrame:
    """Exams, cases and rate per combination of the segment dimensions (by default age group,
    gender, BMI class, cholesterol status and smoking).

    Only combinations with at least ``min_size`` usable exams; highest rate
    first, then most exams, then the labels with nulls first.
    """
    dims = dims or segment_labels()
    labelled = usable_exams(staged).select(*[c.alias(n) for n, c in dims.items()], "target")
    grouped = _with_rate(labelled.groupBy(*dims).agg(*_rates()))
    return grouped.where(F.col("exams") >= min_size).orderBy(
        F.desc("disease_rate"), F.desc("exams"), *[F.asc_nulls_first(c) for c in dims]
    )


def clinic_lookup(clinics: DataFrame) -> DataFrame:
    """clinic_id, region and area_type (trimmed, lower case) of each clinic, broadcast when small."""
    cleaned = clinics.select(
        "clinic_id", "region", F.lower(F.trim(F.col("area_type"))).alias("area_type")
    )
    return sized_broadcast(cleaned)


def regional_prevalence(staged: DataFrame, clinics: DataFrame) -> DataFrame:
    """People, exams, cases and rate per region and area type, with region totals and an overall row.

    One rollup over the joined exams; the grouping id tells the levels apart, so
    a null region from an unknown clinic is not confused with a total.
    """
    joined = usable_exams(staged).join(clinic_lookup(clinics), "clinic_id", "left")
    rolled = joined.rollup("region", "area_type").agg(
        F.grouping_id().alias("_level"),
        F.count_distinct("person_id").alias("people"),
        *_rates(),
    )
    level = F.when(F.col("_level") == 0, "area").when(F.col("_level") == 1, "region").otherwise("all")
    return _with_rate(rolled).select(
        level.alias("level"), "region", "area_type", "people", "exams", "cases", "disease_rate"
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def utc_period(ts: Column | str, grain: str = "month") -> Column:
    """First day of the UTC 'week', 'month', 'quarter' or 'year' holding a timestamp."""
    return F.trunc(utc_date(ts), grain)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return utc_period(ts, "month")


def prevalence_over_time(staged: DataFrame, time_col: str = "observed_at", grain: str = "month") -> DataFrame:
    """Exams, cases and rate per calendar period of examination (late arrivals count in their exam period).

    The period column is named after the grain ('month' by default).
    """
    grouped = usable_exams(staged).groupBy(utc_period(time_col, grain).alias(grain)).agg(*_rates())
    return _with_rate(grouped).orderBy(grain)


# Exam columns that a healthy limit can name.
MEASURABLE = ("cholesterol", "resting_bp", "bmi")


def benchmark_comparison(staged: DataFrame, limits: DataFrame, measures: Sequence[str] = MEASURABLE) -> DataFrame:
    """Each exam's gap to the healthy limit of every measure it has a reading for, beside its risk tier."""
    base = exams(staged).select(
        "record_id",
        "person_id",
        bands.risk_level("cholesterol", "resting_bp").alias("risk_level"),
        *[F.col(m).cast("double").alias(m) for m in measures],
    )
    long = base.unpivot(["record_id", "person_id", "risk_level"], list(measures), "measure", "value")
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    joined = long.join(sized_broadcast(limits.select("measure", "limit_value")), "measure")
    return joined.select(
        "record_id",
        "person_id",
        "measure",
        "value",
        "limit_value",
        (F.col("value") - F.col("limit_value")).alias("gap"),
        (F.col("value") >= F.col("limit_value")).alias("above_limit"),
        "risk_level",
    )


def risk_progress(staged: DataFrame, person: str = "person_id", time_col: str = "observed_at") -> DataFrame:
    """Change in cholesterol, BP and risk tier between each exam and the person's previous exam.

    Exams are sorted into ranges by person, time and record, so even one person's exams may span tasks, and each is
    read beside the one before it.  Copies of a record are equal and therefore neighbours, so they need no
    deduplication of their own: a copy is left out as it follows the same record.
    """
    tiered = staged.select(
        person,
        "record_id",
        time_col,
        bands.not_nan("cholesterol").alias("cholesterol"),
        bands.not_nan("resting_bp").alias("resting_bp"),
        bands.risk_level("cholesterol", "resting_bp").alias("risk_level"),
    )
    beside = with_previous(tiered, [person, time_col, "record_id"])
    paired = beside.where((F.col(person) == F.col(f"prev_{person}")) & (F.col("record_id") != F.col("prev_record_id")))
    now, before = bands.risk_rank("risk_level"), bands.risk_rank("prev_risk_level")
    return paired.select(
        person,
        "record_id",
        "prev_record_id",
        ((F.unix_micros(time_col) - F.unix_micros(f"prev_{time_col}")) / F.lit(86_400_000_000.0)).alias("days_between"),
        (F.col("cholesterol") - F.col("prev_cholesterol")).alias("cholesterol_change"),
        (F.col("resting_bp") - F.col("prev_resting_bp")).alias("bp_change"),
        "prev_risk_level",
        "risk_level",
        F.when(now > before, "up").when(now < before, "down").otherwise("same").alias("tier_change"),
    )


def limits_map(limits: DataFrame, measures: Sequence[str] = MEASURABLE) -> dict[str, float]:
    """The healthy limits as measure -> limit; one value for each of ``measures`` at most, the lowest, is read."""
    rows = limits.where(F.col("measure").isin(*measures)).groupBy("measure").agg(F.min("limit_value").alias("limit_value"))
    return {r["measure"]: float(r["limit_value"]) for r in rows.collect()}


def personal_health_summary(
    staged: DataFrame, limits: Mapping[str, float], measures: Sequence[str] = MEASURABLE
) -> DataFrame:
    """Per person: exams, latest readings and tier, first tier, and limits exceeded at the latest exam.

    One aggregation per person with max_by/min_by on (observed_at, record_id),
    combined map-side, so a person with many exams does not need a window.
    """
    ordered = F.struct("observed_at", "record_id")
    latest = F.struct(
        F.col("record_id").alias("record_id"),
        F.col("observed_at").alias("observed_at"),
        *[bands.not_nan(m).alias(m) for m in measures],
        bands.risk_level("cholesterol", "resting_bp").alias("risk_level"),
    )
    per_person = exams(staged).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("exams"),
        F.max_by(latest, ordered).alias("_last"),
        F.min_by(bands.risk_level("cholesterol", "resting_bp"), ordered).alias("first_risk_level"),
    )
    exceeded = F.lit(0)
    for m, limit in limits.items():
        if m in measures:
            exceeded = exceeded + F.when(F.col(f"_last.{m}") >= F.lit(limit), 1).otherwise(0)
    return per_person.select(
        "person_id",
        "exams",
        F.col("_last.record_id").alias("last_record_id"),
        F.col("_last.observed_at").alias("last_observed_at"),
        F.col("_last.cholesterol").alias("last_cholesterol"),
        F.col("_last.resting_bp").alias("last_resting_bp"),
        F.col("_last.bmi").alias("last_bmi"),
        F.col("_last.risk_level").alias("last_risk_level"),
        "first_risk_level",
        exceeded.cast("int").alias("limits_exceeded"),
    )


def population_by_region(staged: DataFrame, clinics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct persons with usable exams per region (HyperLogLog++, ~1% error).

    Copies of a record share their person, so no deduplication shuffle is needed:
    sketches are merged map-side and only one small sketch per region is shuffled.
    """
    joined = staged.where(usable(staged)).join(clinic_lookup(clinics), "clinic_id", "left")
    return joined.groupBy("region").agg(
        F.approx_count_distinct("person_id", rsd).cast("double").alias("persons_estimate")
    )


def bmi_categories(staged: DataFrame) -> DataFrame:
    """record_id, bmi as stored and its class (null bmi falls in the last class, 'Obese')."""
    return exams(staged).select("record_id", "bmi", bands.bmi_category("bmi").alias("bmi_category"))


def cholesterol_status(staged: DataFrame) -> DataFrame:
    """The dashboard status on the raw reading beside the extract category on the rounded reading."""
    rounded = F.round(bands.not_nan("cholesterol"))
    return exams(staged).select(
        "record_id",
        "cholesterol",
        bands.cholesterol_status("cholesterol").alias("cholesterol_status"),
        bands.cholesterol_category(rounded).alias("cholesterol_category"),
    )


# Clinical factors compared with each other and with the outcome, in report order.
FACTORS = ("age", "resting_bp", "cholesterol", "max_heart_rate", "oldpeak", "num_major_vessels", "target")


# Products of readings are summed in two parts of at most 32 bits, so that a task's sums stay exact in 64 bits.
HALF = 31


def _exact_units(patients: DataFrame, factor: str) -> Column:
    """The factor as a whole number: an INT reading, or a one-decimal reading times ten."""
    scale = getattr(patients.schema[factor].dataType, "scale", 0) or 0
    return (F.col(factor) * F.lit(10**scale) if scale else F.col(factor)).cast("bigint")


def _moments(patients: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Exact sums of the factors and of their products, for each task and pattern of present factors.

    ``present`` has one bit for each factor.  Patients are only counted and added up here, so however many there
    are, a task leaves at most one row for each pattern.
    """
    units = patients.select(*(_exact_units(patients, f).alias(f) for f in factors))
    present = F.lit(0)
    for i, f in enumerate(factors):
        present = present + F.when(F.col(f).isNotNull(), 1 << i).otherwise(0)
    sums = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(factors):
        sums.append(F.sum(a).alias(f"s_{a}"))
        for b in factors[i:]:
            product = F.col(a) * F.col(b)
            sums += [F.sum(F.shiftright(product, HALF)).alias(f"high_{a}_{b}"), F.sum(product.bitwiseAND((1 << HALF) - 1)).alias(f"low_{a}_{b}")]
    return units.groupBy(present.alias("present"), F.spark_partition_id().alias("task")).agg(*sums)


def factor_correlation(patients: DataFrame, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Population Pearson correlation for every unordered pair of factors, over rows where both are present.

    Patients are added up once by the pattern of their present factors; each pair then takes the sums of the
    patterns that have both.  Sums are exact, as readings are integers of 32 bits (or one-decimal numbers), and the
    coefficient (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2)) is formed once
    per pair.  A constant factor or fewer than two rows gives null.
    """
    spark = patients.sparkSession
    pairs = [(a, b) for i, a in enumerate(factors) for b in factors[i + 1 :]]

    def exact(a: str, b: str) -> Column:
        high, low = (F.col(f"{part}_{a}_{b}").cast("decimal(38,0)") for part in ("high", "low"))
        return (high * F.lit(1 << HALF).cast("decimal(10,0)") + low).cast("decimal(38,0)")

    entries = []
    for a, b in pairs:
        both = (1 << factors.index(a)) | (1 << factors.index(b))
        parts = {"n": F.col("n"), "sx": F.col(f"s_{a}"), "sy": F.col(f"s_{b}"), "sxx": exact(a, a), "syy": exact(b, b), "sxy": exact(a, b)}
        columns = [value.cast("decimal(38,0)").alias(name) for name, value in parts.items()]
        entry = F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"), *columns)
        entries.append(F.when(F.col("present").bitwiseAND(both) == both, entry))
    grouped = _moments(patients, factors).select(F.explode(F.array_compact(F.array(*entries))).alias("pair")).select("pair.*")
    stats = grouped.groupBy("factor_a", "factor_b").agg(*(F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")))

    def d(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).cast("decimal(38,0)")

    n = d("n")
    cov = n * d("sxy") - d("sx") * d("sy")
    vx = n * d("sxx") - d("sx") * d("sx")
    vy = n * d("syy") - d("sy") * d("sy")
    defined = (n >= 2) & (vx > 0) & (vy > 0)
    ratio = cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    corr = F.when(defined, F.least(F.greatest(ratio, F.lit(-1.0)), F.lit(1.0)))  # greatest() skips nulls
    # The pair list is fixed by the factor names, so every pair has its row even over no data.
    names = spark.createDataFrame(pairs, "factor_a STRING, factor_b STRING")
    return names.join(stats, ["factor_a", "factor_b"], "left").select(
        "factor_a",
        "factor_b",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_pairs"),
        corr.alias("correlation"),
    )
