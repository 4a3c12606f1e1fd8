"""Keeping dashboard tables current as new files arrive.

Each job reads a folder of arriving Parquet files as a stream, keeps its
progress in a checkpoint folder, and runs with ``trigger(availableNow=True)``:
one call processes everything that arrived since the last call and stops, so
a scheduler can run it after each delivery and a restart resumes where the
previous run stopped.  The statistics keep one row of state per group and replace their target, which they own,
after every trigger.  The monthly job keeps the ids it has counted on disk, by month, and
rewrites only the months that a trigger touched.  Re-running a trigger is harmless in both.  The feed job
appends through the restartable feed load instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.operators.ids import max_id
from cardiolens.plans import extracts, ingest, scenarios
from cardiolens.schema import PATIENTS_SCHEMA
from cardiolens.sources.store import PatientStore

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("person_id", T.LongType(), True),
        T.StructField("clinic_id", T.LongType(), True),
        T.StructField("observed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        *[T.StructField(c, T.DoubleType(), True) for c in extracts.READINGS],
        T.StructField("target", T.DoubleType(), True),
        T.StructField("bmi", T.DoubleType(), True),
        T.StructField("smoker", T.BooleanType(), True),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("batch_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("clinic_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)


def _arrivals(spark: SparkSession, schema: T.StructType, source_dir: str) -> DataFrame:
    """Files under ``source_dir``, subfolders included (one subfolder per delivery is typical)."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(source_dir)


def run_available(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def refresh_statistics(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> None:
    """Bring the statistics extract at ``target`` up to date with the patient files in ``source_dir``.

    The stream keeps per gender and decade the sums and counts (never rounded
    means), so the rounded means are always those of all rows read.
    """
    rows = _arrivals(spark, PATIENTS_SCHEMA, source_dir)
    partials = extracts.statistics_partials(rows)

    def replace(batch: DataFrame, batch_id: int) -> None:
        final = extracts.statistics_from_partials(batch).orderBy("age_decade", "gender")
        final.write.mode("overwrite").parquet(target)

    writer = partials.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(replace)
    run_available(writer)


COUNTED_SCHEMA = "record_id BIGINT, is_case BOOLEAN, month DATE"
MONTHLY_SCHEMA = "month DATE, exams BIGINT, cases BIGINT, disease_rate DOUBLE"


def refresh_monthly_prevalence(spark: SparkSession, source_dir: str, target: str, checkpoint: str) -> None:
    """Bring the monthly prevalence table at ``target`` up to date with the exam files in ``source_dir``.

    Every record counts once, in whatever order its copies and the files arrive, and in the month of
    the exam.  The records counted so far lie in the folder ``counted`` inside ``checkpoint``, one folder per month.
    As copies of a record share its month, new exams are compared with the records of their own months only, and only these months are counted again.
    Nothing is kept in memory between triggers.  A trigger that stopped halfway may have recorded some of its exams; run
    again, it adds the others.  Exams without a time are left out.  Read the table with ``read_monthly_prevalence``.
    """
    counted = f"{checkpoint}/counted"
    for path, schema in ((counted, COUNTED_SCHEMA), (target, MONTHLY_SCHEMA)):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy("month").parquet(path)

    def count_new(batch: DataFrame, batch_id: int) -> None:
        month = scenarios.utc_month("observed_at").alias("month")
        exams = scenarios.usable_exams(batch.where("observed_at IS NOT NULL"))
        exams = exams.select("record_id", scenarios.is_case().alias("is_case"), month).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = F.col("month").isin([r["month"] for r in exams.select("month").distinct().collect()])
            known = batch.sparkSession.read.schema(COUNTED_SCHEMA).parquet(counted).where(touched)
            new = exams.join(known, ["month", "record_id"], "left_anti").hint("rebalance", "month")
            new.write.mode("append").partitionBy("month").parquet(counted)
        finally:
            exams.unpersist()
        known = batch.sparkSession.read.schema(COUNTED_SCHEMA).parquet(counted).where(touched)
        months = known.groupBy("month").agg(F.count(F.lit(1)).alias("exams"), F.count_if("is_case").alias("cases"))
        months = months.withColumn("disease_rate", F.col("cases") / F.col("exams")).coalesce(1)
        months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target)

    exams = _arrivals(spark, STAGED_SCHEMA, source_dir)
    run_available(exams.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count_new))


def read_monthly_prevalence(spark: SparkSession, target: str) -> DataFrame:
    """The monthly table: month, exams, cases and disease_rate."""
    return spark.read.schema(MONTHLY_SCHEMA).parquet(target).select("month", "exams", "cases", "disease_rate")


def ingest_feed_files(
    spark: SparkSession,
    source_dir: str,
    store: PatientStore,
    checkpoint: str,
    known_patients: DataFrame | None = None,
    at: datetime | None = None,
) -> None:
    """Load newly arrived feed files into the store's patients table.

    Each trigger's lines are loaded like a batch load (parse, validate,
    quarantine, number after the highest id, append, and report its counts in
    the store's ``load_reports`` table).  Each run takes all files that arrived
    since the previous run; as deliveries arrive in ``received_at`` order,
    numbering across runs follows the whole feed's order.  A trigger
    replayed after a stop skips lines its ledger already holds.
    """
    store.create(spark)
    feed = _arrivals(spark, FEED_SCHEMA, source_dir)
    floor = max_id(known_patients) if known_patients is not None else 0

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest.load_feed(batch.sparkSession, batch, store, at=at, min_start=floor)

    # No per-trigger file cap: a run takes every newly arrived file as one batch, so a delivery
    # split over several files is never numbered across two triggers.
    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    run_available(writer)
    store.refresh(spark)
