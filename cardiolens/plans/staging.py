"""Staging the raw feed as a header CSV with named columns, and profiling what was staged."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.functions.parsing import parse_feed
from cardiolens.operators.quality import profile
from cardiolens.schema import READING_COLUMNS
from cardiolens.sources.csv import read_csv, write_csv

STAGED_FEED_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in READING_COLUMNS]
)


@dataclass
class StageReport:
    """The staged rows read back, the malformed lines left out, and the profile of the staged file."""

    rows: DataFrame
    malformed: int
    profile: DataFrame


def stage_feed(feed: DataFrame, path: str) -> StageReport:
    """Write well-formed feed lines (line_id and the 14 readings, missing as empty) to ``path``.

    No range, code or completeness check applies: incomplete lines and odd
    codes are staged as they are; malformed lines are left out and counted.
    The profile of the staged file (row count, each column's type and non-null
    count) and the malformed count are written to ``<path>_profile``.
    """
    spark = feed.sparkSession
    parsed = parse_feed(feed).checkpoint(eager=True)
    malformed = parsed.agg(F.count_if("malformed")).first()[0]
    write_csv(parsed.where(~F.col("malformed")).drop("malformed"), path)
    rows = read_csv(spark, path, STAGED_FEED_SCHEMA)
    staged_profile = profile(rows).withColumn("malformed_left_out", F.lit(int(malformed)).cast("bigint"))
    staged_profile.write.parquet(f"{path}_profile")
    return StageReport(rows, int(malformed), spark.read.parquet(f"{path}_profile"))
