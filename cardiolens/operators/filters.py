"""Dashboard filters, saved filter presets and chart selections.

An unset filter adds no predicate.  Range bounds are inclusive and a null
bound leaves that side open; a null reading fails any bound that is set.
Plain range and equality filters reach the Parquet scan as pushed filters;
the risk-tier filter works on a derived label and is evaluated after the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardiolens.functions import bands

ALL = "All"
WITH_DISEASE = "With Disease"
WITHOUT_DISEASE = "Without Disease"

# Slider spans of the dashboard: age 20-80, cholesterol 100-400 mg/dl, BP 80-200 mm Hg.
AGE_SPAN = (20, 80)
CHOLESTEROL_SPAN = (100, 400)
BP_SPAN = (80, 200)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_cholesterol(chol: Column | str = "cholesterol") -> Column:
    """Recorded cholesterol: positive readings (0 and null excluded)."""
    return _col(chol) > 0


def in_range(value: Column | str, lo: int | None, hi: int | None) -> Column:
    """lo <= value <= hi with an open side for a None bound; a null value fails (row dropped)."""
    v = _col(value)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= lo)
    if hi is not None:
        cond = cond & (v <= hi)
    return cond


def filter_age(df: DataFrame, lo: int | None = AGE_SPAN[0], hi: int | None = AGE_SPAN[1]) -> DataFrame:
    return df.where(in_range("age", lo, hi))


def filter_cholesterol(
    df: DataFrame, lo: int | None = CHOLESTEROL_SPAN[0], hi: int | None = CHOLESTEROL_SPAN[1]
) -> DataFrame:
    return df.where(in_range("cholesterol", lo, hi))


def filter_blood_pressure(df: DataFrame, lo: int | None = BP_SPAN[0], hi: int | None = BP_SPAN[1]) -> DataFrame:
    return df.where(in_range("resting_bp", lo, hi))


def gender_condition(choice: str | None) -> Column | None:
    """Equality on the stored label (case-sensitive); 'All' or None adds no condition."""
    return None if choice is None or choice == ALL else F.col("gender") == choice


def filter_gender(df: DataFrame, choice: str | None) -> DataFrame:
    cond = gender_condition(choice)
    return df if cond is None else df.where(cond)


def disease_condition(choice: str | None) -> Column | None:
    if choice is None or choice == ALL:
        return None
    if choice == WITH_DISEASE:
        return F.col("target") == 1
    if choice == WITHOUT_DISEASE:
        return F.col("target") == 0
    raise ValueError(f"unknown disease status {choice!r}")


def filter_disease_status(df: DataFrame, choice: str | None) -> DataFrame:
    cond = disease_condition(choice)
    return df if cond is None else df.where(cond)


def filter_risk_level(df: DataFrame, levels: Sequence[str] | None) -> DataFrame:
    """Rows whose risk tier is one of ``levels``; None adds no condition, an empty list keeps nothing."""
    if levels is None:
        return df
    return df.where(bands.risk_level("cholesterol", "resting_bp").isin(list(levels)))


@dataclass(frozen=True)
class FilterState:
    """One state of the dashboard's shared filters; fields left None add no predicate."""

    age_min: int | None = None
    age_max: int | None = None
    cholesterol_min: int | None = None
    cholesterol_max: int | None = None
    bp_min: int | None = None
    bp_max: int | None = None
    gender: str | None = None
    disease_status: str | None = None
    risk_levels: tuple[str, ...] | None = None

    def predicate(self) -> Column:
        cond = F.lit(True)
        for col, lo, hi in (
            ("age", self.age_min, self.age_max),
            ("cholesterol", self.cholesterol_min, self.cholesterol_max),
            ("resting_bp", self.bp_min, self.bp_max),
        ):
            if lo is not None or hi is not None:
                cond = cond & in_range(col, lo, hi)
        for extra in (gender_condition(self.gender), disease_condition(self.disease_status)):
            if extra is not None:
                cond = cond & extra
        if self.risk_levels is not None:
            cond = cond & bands.risk_level("cholesterol", "resting_bp").isin(list(self.risk_levels))
        return cond


# The dashboard's default slider spans as one filter state.
SLIDER_SPANS = FilterState(*AGE_SPAN, *CHOLESTEROL_SPAN, *BP_SPAN)


def apply_filters(df: DataFrame, state: FilterState) -> DataFrame:
    """All of the state's conditions as one conjunctive filter, applied once ahead of every chart."""
    return df.where(state.predicate())


# Presets that share one bitmap: those of a 64-bit number but its sign.
BITMAP = 63
RANGES = (("age", "age_min", "age_max"), ("cholesterol", "cholesterol_min", "cholesterol_max"), ("resting_bp", "bp_min", "bp_max"))


def _bitmap(rows: list[Row], met: Callable[[Row], bool]) -> int:
    return sum(1 << i for i, preset in enumerate(rows) if met(preset))


def _range_bitmap(rows: list[Row], column: str, low: str, high: str) -> Column:
    """The presets whose bounds a reading meets, found by halving the ranges between all their bounds."""
    starts = sorted({p[low] for p in rows if p[low] is not None} | {p[high] + 1 for p in rows if p[high] is not None})

    def met(value: float) -> int:
        return _bitmap(rows, lambda p: (p[low] is None or p[low] <= value) and (p[high] is None or value <= p[high]))

    bitmaps = [met(value) for value in (float("-inf"), *starts)]

    def search(first: int, last: int) -> str:
        if first == last:
            return f"{bitmaps[first]}L"
        middle = (first + last + 1) // 2
        return f"IF({column} < {starts[middle - 1]}L, {search(first, middle - 1)}, {search(middle, last)})"

    unbounded = _bitmap(rows, lambda p: p[low] is None and p[high] is None)
    return F.expr(f"IF({column} IS NULL, {unbounded}L, {search(0, len(starts))})")


def _label_bitmap(label: Column, values: Iterable[str], rows: list[Row], met: Callable[[Row, str | None], bool]) -> Column:
    """The presets that a label meets; ``None`` stands for every label not among ``values``."""
    found = F.lit(_bitmap(rows, lambda p: met(p, None))).cast("bigint")
    for value in values:
        found = F.when(label == value, F.lit(_bitmap(rows, lambda p, v=value: met(p, v))).cast("bigint")).otherwise(found)
    return found


def preset_bitmap(rows: list[Row]) -> Column:
    """One bit for each of up to 63 saved presets: whether the patient meets it.

    Every condition looks its value up once, for all presets, and the bitmaps found are intersected.  Bounds are inclusive and
    null bounds open; a null reading fails a set bound.  Gender and disease status 'All' or null set no condition; a null
    list of risk tiers sets none, and an empty one selects nobody.
    """
    genders = {p["gender"] for p in rows} - {None, ALL}
    status = F.when(F.col("target") == 1, WITH_DISEASE).when(F.col("target") == 0, WITHOUT_DISEASE)
    tier = bands.risk_level("cholesterol", "resting_bp")
    bitmap = _label_bitmap(F.col("gender"), sorted(genders), rows, lambda p, v: p["gender"] in (None, ALL, v))
    for found in (
        _label_bitmap(status, (WITH_DISEASE, WITHOUT_DISEASE), rows, lambda p, v: p["disease_status"] in (None, ALL, v)),
        _label_bitmap(tier, bands.RISK_LEVELS, rows, lambda p, v: p["risk_levels"] is None or v in p["risk_levels"]),
        *(_range_bitmap(rows, *names) for names in RANGES),
    ):
        bitmap = bitmap.bitwiseAND(found)
    return bitmap


PRESET_COLUMNS = ("preset_id", *(bound for _, *bounds in RANGES for bound in bounds), "gender", "disease_status", "risk_levels")


def preset_membership(patients: DataFrame, presets: DataFrame) -> DataFrame:
    """Patient rows plus ``preset_ids``: the ids of the presets each patient meets (one row per patient).

    Saved presets are read into the plan, 63 to a bitmap, so patients are neither joined nor shuffled, however many
    presets there are.
    """
    rows = presets.select(*PRESET_COLUMNS).orderBy("preset_id").collect()
    members, lists = patients, []  # of each preset, its id or null
    for i in range(0, len(rows), BITMAP):
        part = rows[i : i + BITMAP]
        members = members.withColumn(f"_met{i}", preset_bitmap(part))
        lists += [F.when(F.col(f"_met{i}").bitwiseAND(1 << place) != 0, F.lit(p["preset_id"]).cast("bigint")) for place, p in enumerate(part)]
    return members.select(*patients.columns, F.array_compact(F.array(*lists).cast("array<bigint>")).alias("preset_ids"))


def explode_membership(members: DataFrame) -> DataFrame:
    """One row per patient and preset met, with ``preset_id``; expanded inside the consuming pipeline."""
    cols = [c for c in members.columns if c != "preset_ids"]
    # A plain explode would first filter on the list's size, and so match every patient twice.
    return members.select(*cols, F.explode_outer("preset_ids").alias("preset_id")).where("preset_id IS NOT NULL")


def tag_presets(patients: DataFrame, presets: DataFrame) -> DataFrame:
    """Patient rows tagged with each preset they meet: all patient columns plus ``preset_id``."""
    return explode_membership(preset_membership(patients, presets))


def _normalized(c: Column) -> Column:
    return F.lower(F.trim(c))


def _picked(patients: DataFrame, selections: DataFrame) -> tuple[DataFrame, dict[int, Column]]:
    """``patients`` with bitmaps of the picks they match, and for each selection whether any pick of it matches.

    Picks are made by hand and therefore few; they are read into the plan, so patients are scanned once and not joined.
    """
    labels = [_normalized(F.col(c)).alias(c) for c in ("age_group", "gender")]
    rows = selections.select("selection_id", *labels).distinct().orderBy("selection_id").collect()
    matches: dict[int, Column] = {}
    for i in range(0, len(rows), BITMAP):
        part, name = rows[i : i + BITMAP], f"_picks{i}"
        found = [
            _label_bitmap(label, sorted({p[c] for p in part} - {None}), part, lambda p, v, c=c: p[c] in (None, v))
            for c, label in (("age_group", _normalized(bands.age_group("age"))), ("gender", _normalized(F.col("gender"))))
        ]
        patients = patients.withColumn(name, found[0].bitwiseAND(found[1]))
        for selection in {p["selection_id"] for p in part}:
            mask = _bitmap(part, lambda p, s=selection: p["selection_id"] == s)
            matches[selection] = matches.get(selection, F.lit(False)) | (F.col(name).bitwiseAND(mask) != 0)
    return patients, matches


def _selection(selection_id: int) -> Column:
    return F.lit(selection_id).cast("bigint")


def cross_filter(patients: DataFrame, selections: DataFrame) -> DataFrame:
    """(selection_id, patient_id) for every patient matching at least one pick of the selection.

    Repeated or overlapping picks add no rows.
    """
    rows, matches = _picked(patients.select("patient_id", "age", "gender"), selections)
    ids = F.array(*(F.when(matched, _selection(s)) for s, matched in matches.items())).cast("array<bigint>")
    return rows.select(F.explode_outer(ids).alias("selection_id"), "patient_id").where("selection_id IS NOT NULL")


def highlight(patients: DataFrame, selections: DataFrame) -> DataFrame:
    """(selection_id, patient_id, highlighted) for every selection and every patient, by definition of a highlight."""
    rows, matches = _picked(patients.select("patient_id", "age", "gender"), selections)
    flags = [F.struct(_selection(s).alias("selection_id"), matched.alias("highlighted")) for s, matched in matches.items()]
    flags = F.array(*flags).cast("array<struct<selection_id: bigint, highlighted: boolean>>")
    return rows.select("patient_id", F.inline(flags)).select("selection_id", "patient_id", "highlighted")
