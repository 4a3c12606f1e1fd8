"""Clustered file layout of the patients table for fast selection.

Rows are partitioned into folders by gender and outcome.  Inside a folder, files follow a space-filling curve
over age and cholesterol: each file covers a small range of both, so a filter on either one skips
most files by their min/max statistics.  Rows of a file are ordered by age then cholesterol.  Range
partitioning on folder keys and curve, then on the patient id, spreads a few large groups, even of equal
keys, over many write tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.config import output_partitions
from cardiolens.schema import PATIENTS_SCHEMA

CLUSTER_PARTITIONS = ("gender", "target")
CLUSTER_ORDER = ("age", "cholesterol")
CURVE_BITS = 6  # the curve runs over a grid of 2 ** CURVE_BITS steps in both columns


def hilbert_order(bits: int = CURVE_BITS) -> list[int]:
    """Place on a Hilbert curve of each cell of a square grid, row by row; neighbours on the curve are neighbours in the grid."""
    side, places = 1 << bits, []
    for cell in range(side * side):
        x, y, place = cell // side, cell % side, 0
        for step in (1 << bit for bit in reversed(range(bits))):
            right, up = int(x & step > 0), int(y & step > 0)
            place += step * step * ((3 * right) ^ up)
            if not up:  # the quarter's own curve is turned
                x, y = (step - 1 - y % step, step - 1 - x % step) if right else (y % step, x % step)
        places.append(place)
    return places


def curve_position(df: DataFrame, columns: tuple[str, str]) -> Column:
    """A row's place on a Hilbert curve over two numeric columns.

    The grid spans all but the lowest and highest hundredth of the values, which lie in its outer cells; so do nulls, in the first.
    """
    steps, cell = 1 << CURVE_BITS, F.lit(0)
    ends = df.agg(*(F.percentile_approx(column, [0.01, 0.99], 200) for column in columns)).first()
    for column, span in zip(columns, ends, strict=True):
        low, high = (float(end) for end in span or (0, 0))
        number = F.floor((F.col(column) - low) * (steps / (high - low or 1.0)))
        cell = cell * steps + F.coalesce(F.least(F.greatest(number, F.lit(0)), F.lit(steps - 1)), F.lit(0))
    return F.get(F.expr(f"array({', '.join(map(str, hilbert_order()))})"), cell.cast("int"))


def write_clustered(
    df: DataFrame,
    path: str,
    partition_by=CLUSTER_PARTITIONS,
    sort_by=CLUSTER_ORDER,
    replace: bool = False,
    num_files: int | None = None,
) -> None:
    """Write the clustered layout at ``path``; with ``replace`` earlier output there is replaced.

    ``sort_by`` names two numeric columns.  ``num_files`` is the number of ranges written, by default one for each input split.
    """
    spread_by = [c for c in ("patient_id",) if c in df.columns]
    (
        df.withColumn("_curve", curve_position(df, sort_by))
        .repartitionByRange(num_files or output_partitions(df), *partition_by, "_curve", *spread_by)
        .drop("_curve")
        .sortWithinPartitions(*partition_by, *sort_by)
        .write.mode("overwrite" if replace else "errorifexists")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    """The clustered patients table with its 16 columns in table order and types."""
    return spark.read.schema(PATIENTS_SCHEMA).parquet(path).select(*PATIENTS_SCHEMA.fieldNames())
