"""Loading exam readings into the patients table.

Two inputs: the raw headerless clinic feed (one row per delivered line) and
the staged exam file (named numeric columns).  Both are validated with the
same refusal reasons, typed the same way and numbered densely in arrival
order after the highest existing ``patient_id``.  Parsing, validation and
typing fuse into one scan stage; only the id numbering shuffles.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.config import ensure_checkpoint_dir
from cardiolens.functions.parsing import expand_readings, with_parsed_readings
from cardiolens.operators import cleaning
from cardiolens.operators.ids import assign_dense_ids, ids_from_positions, in_positions, max_id
from cardiolens.schema import PATIENT_COLUMNS, READING_COLUMNS, REASONS
from cardiolens.sources.store import (
    PatientStore,
    append_ledger,
    append_patients,
    append_rows,
    record_load,
    record_start,
)

# Order in which feed lines are numbered: arrival, then position in the delivered file.
FEED_ORDER = ("received_at", "batch_file", "line_no", "line_id")
# Order in which staged exams are numbered.
STAGED_ORDER = ("received_at", "record_id")
FEED_KEEP = ("line_id", "batch_file", "line_no", "received_at", "line")


def assess_feed(feed: DataFrame, keep: tuple[str, ...] = FEED_KEEP) -> DataFrame:
    """Each feed line's ``keep`` columns, parsed readings, ``malformed`` and ``reason`` (null when accepted)."""
    parsed = with_parsed_readings(feed, "line", keep)
    assessed = parsed.withColumn("reason", cleaning.feed_refusal_reason(F.col("readings"), F.col("malformed")))
    return assessed.select(*keep, *expand_readings(), "malformed", "reason")


def rejected_feed_lines(assessed: DataFrame) -> DataFrame:
    """The quarantine rows: line_id, batch_file, line_no, the unchanged line and the reason."""
    return assessed.where(F.col("reason").isNotNull()).select("line_id", "batch_file", "line_no", "line", "reason")


def audit_counts(assessed: DataFrame) -> DataFrame:
    """Lines read, refused per reason and loaded, as six (measure, line_count) rows in one aggregate."""
    agg = assessed.agg(
        F.count(F.lit(1)).alias("read"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.count_if(F.col("reason").isNull()).alias("loaded"),
    )
    return agg.unpivot([], ["read", *REASONS, "loaded"], "measure", "line_count")


def number_and_type(accepted: DataFrame, order: tuple[str, ...], start: int, at: datetime | None) -> DataFrame:
    """Dense ids after ``start`` in ``order``, then the patients columns."""
    numbered = assign_dense_ids(accepted, order, "patient_id", start=start)
    return cleaning.to_patients(numbered, at)


def prepare_patients(feed: DataFrame, start: int = 0, at: datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(patients rows numbered after ``start``, refused lines with reasons) for feed lines, without writing."""
    assessed = assign_dense_ids(assess_feed(feed), FEED_ORDER, "patient_id", start=start, numbered=F.col("reason").isNull())
    patients = cleaning.to_patients(assessed.where(F.col("patient_id").isNotNull()), at)
    return patients, rejected_feed_lines(assessed)


@dataclass
class LoadReport:
    """What one load did: its id, the rows it appended, and lines read/refused/loaded."""

    load_id: str
    loaded: DataFrame
    counts: dict[str, int]


def count_outcomes(assessed: DataFrame) -> dict[str, int]:
    """Lines read, refused per reason and loaded, collected as one small row."""
    return {r["measure"]: int(r["line_count"]) for r in audit_counts(assessed).collect()}


def _patients_of(assessed: DataFrame) -> DataFrame:
    """The patients rows of a load's numbered lines."""
    accepted = assessed.where(F.col("patient_id").isNotNull())
    return cleaning.conform_types(accepted, keep=("patient_id", "created_at")).select(*PATIENT_COLUMNS)


def _append_outputs(store: PatientStore, patients: DataFrame, refused: DataFrame) -> None:
    """Append a load's patients and quarantine rows; the two appends run as concurrent jobs."""
    writes = (lambda: append_patients(patients, store), lambda: append_rows(refused, store.quarantine))
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()


def _planned(spark: SparkSession, store: PatientStore, load_id: str) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """A planned load's assessed lines with their ids, and the ledger, patients and quarantine rows that follow from them."""
    plan = spark.table(store.plan(load_id))
    first = plan.select("start").first()
    assessed = ids_from_positions(plan, start=first["start"] if first else 0)
    load = F.lit(load_id).alias("load_id")
    ledger = assessed.select("line_id", F.coalesce("reason", F.lit("loaded")).alias("outcome"), load, "patient_id")
    return assessed, ledger, _patients_of(assessed), rejected_feed_lines(assessed).withColumn("load_id", load)


def finish_pending_loads(spark: SparkSession, store: PatientStore) -> list[str]:
    """Complete loads that were planned but have no report (the run stopped midway), and return their ids.

    A stop can leave any part of an append, so exactly the planned rows that are absent are appended.  All
    comes from the plan stored with the load; the feed isn't needed.  The plan's table stays, and may be dropped by hand.
    """
    reported = spark.table(store.reports).select("load_id")
    started = spark.table(store.starts).where(F.col("source") == "feed").select("load_id")
    pending = [r["load_id"] for r in started.join(reported, "load_id", "left_anti").distinct().collect()]
    ensure_checkpoint_dir(spark)
    for load_id in pending:
        assessed, ledger, patients, refused = _planned(spark, store, load_id)

        def absent(rows: DataFrame, table: str, key: str) -> DataFrame:
            # Checkpointed, as the table is appended to while these rows are read.
            return rows.join(spark.table(table).select(key), key, "left_anti").select(*rows.columns).checkpoint()

        append_ledger(absent(ledger, store.ledger, "line_id"), store)
        quarantined = spark.table(store.quarantine).where(F.col("load_id") == load_id).select("line_id")
        refused = refused.join(quarantined, "line_id", "left_anti").select(*refused.columns).checkpoint()
        _append_outputs(store, absent(patients, store.patients, "patient_id"), refused)
        record_load(spark, store, load_id, "feed", count_outcomes(assessed))
    store.refresh(spark)
    return pending


def next_start(spark: SparkSession, store: PatientStore, *others: int) -> int:
    """The highest id in the store's patients, planned in its ledger, or among ``others``."""
    planned = spark.table(store.ledger).agg(F.max("patient_id")).first()[0] or 0
    return max(store.max_patient_id(spark), planned, *others)


def load_feed(
    spark: SparkSession,
    feed: DataFrame,
    store: PatientStore,
    known_patients: DataFrame | None = None,
    at: datetime | None = None,
    min_start: int = 0,
) -> LoadReport:
    """Load feed lines into the store: parse, validate, quarantine refusals, number, append.

    The assessed lines are range-partitioned on (refused, arrival order) and written once, as
    the load's plan: that table feeds the counts, the numbering, the ledger (line, outcome, assigned id,
    load) and the patients and quarantine appends.  A one-row start marks the plan as whole, and the
    load report is written last as the sign that the load is complete.  A rerun first finishes any load
    left without a report, from its plan, then skips every line the ledger holds, so no line is loaded or
    quarantined twice whatever the stops.  Ids continue after the highest ``patient_id`` in the store and in
    ``known_patients``, and never below ``min_start``.
    """
    store.create(spark)
    store.refresh(spark)
    finish_pending_loads(spark, store)
    load_id = uuid.uuid4().hex
    known = max_id(known_patients) if known_patients is not None else 0
    start = next_start(spark, store, known, min_start)
    fresh = feed.join(spark.table(store.ledger).select("line_id"), "line_id", "left_anti")
    # Parsed once: the range sampling and the plan both read this cached result.
    parsed = assess_feed(fresh).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        plan = in_positions(parsed, FEED_ORDER, numbered=F.col("reason").isNull()).withColumn("start", F.lit(start).cast("bigint"))
        cleaning.stamp_created_at(plan, at).write.saveAsTable(store.plan(load_id))
    finally:
        parsed.unpersist()
    record_start(spark, store, load_id, "feed")
    assessed, ledger, patients, refused = _planned(spark, store, load_id)
    counts = count_outcomes(assessed)
    append_ledger(ledger, store)
    _append_outputs(store, patients, refused)
    record_load(spark, store, load_id, "feed", counts)
    spark.sql(f"DROP TABLE {store.plan(load_id)}")
    store.refresh(spark)
    loaded = spark.table(store.patients).where(
        (F.col("patient_id") > start) & (F.col("patient_id") <= start + counts["loaded"])
    )
    return LoadReport(load_id, loaded.select(*PATIENT_COLUMNS), counts)


def assess_staged(staged: DataFrame) -> DataFrame:
    """Staged rows with ``reason``: incomplete, invalid_gender or out_of_range (oldpeak), else null."""
    return cleaning.split_rejects(staged, malformed=None, check_integers=False)


def conform_staged(staged: DataFrame) -> DataFrame:
    """record_id and the 14 readings typed as stored, for staged rows the loader accepts."""
    accepted = assess_staged(staged).where(F.col("reason").isNull())
    return cleaning.conform_types(accepted, keep=("record_id",))


def staged_ids(staged: DataFrame, start: int) -> DataFrame:
    """patient_id, record_id, received_at for every staged row, numbered after ``start``."""
    numbered = assign_dense_ids(staged.select("record_id", "received_at"), STAGED_ORDER, "patient_id", start)
    return numbered.select("patient_id", "record_id", "received_at")


def load_staged(
    spark: SparkSession,
    staged: DataFrame,
    store: PatientStore,
    known_patients: DataFrame | None = None,
    at: datetime | None = None,
) -> LoadReport:
    """Load the staged exam file the way the loader does; repeated rows load as separate rows.

    As for the feed, one checkpoint of the assessed rows, ordered with accepted rows
    first, feeds both the counts and the numbering.
    """
    store.create(spark)
    finish_pending_loads(spark, store)
    start = next_start(spark, store, max_id(known_patients) if known_patients is not None else 0)
    assessed = assign_dense_ids(
        assess_staged(staged.select("record_id", "received_at", *READING_COLUMNS)),
        STAGED_ORDER,
        "patient_id",
        start=start,
        numbered=F.col("reason").isNull(),
    )
    counts = count_outcomes(assessed)
    append_patients(cleaning.to_patients(assessed.where(F.col("patient_id").isNotNull()), at), store)
    load_id = uuid.uuid4().hex
    record_load(spark, store, load_id, "staged", {k: v for k, v in counts.items() if k != "malformed"})
    store.refresh(spark)
    loaded = spark.table(store.patients).where(
        (F.col("patient_id") > start) & (F.col("patient_id") <= start + counts["loaded"])
    )
    return LoadReport(load_id, loaded.select(*PATIENT_COLUMNS), counts)
