"""Copying the patients table to and from a relational database over JDBC.

Writes append in batches from every task; each task commits on its own, so a
failed write can leave some partitions written, and repeating an append
repeats rows.  Load into an empty staging table and swap it in when the target
must change all at once.  Reads are split into ranges of a numeric column and
run in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.schema import PATIENT_COLUMNS, PATIENTS_SCHEMA


def write_database(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    batch_size: int = 10_000,
) -> None:
    """Insert the rows into ``table`` in batches of ``batch_size`` from each task."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties or {})


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table (or a parenthesised query with an alias), split into ranges of ``partition_column``."""
    props = properties or {}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props,
    )


def sync_patients(
    patients: DataFrame, url: str, table: str, properties: dict[str, str] | None = None
) -> DataFrame:
    """Append every patients row to ``table`` and read the table back split by patient_id ranges.

    Flags stay booleans and oldpeak keeps its one decimal: the rows are
    read back with the patients types.
    """
    spark = patients.sparkSession
    rows = patients.select(*PATIENT_COLUMNS)
    write_database(rows, url, table, properties)
    bounds = rows.agg(F.min("patient_id"), F.max("patient_id")).first()
    lo, hi = (bounds[0], bounds[1]) if bounds[0] is not None else (0, 0)
    back = read_database(spark, url, table, properties, "patient_id", lo, hi + 1)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PATIENTS_SCHEMA.fields])
