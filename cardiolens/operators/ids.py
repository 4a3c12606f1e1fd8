"""Dense row numbers in a global order, without pulling all rows into one task.

A global ``row_number()`` needs a single partition, and
``monotonically_increasing_id`` leaves gaps.  Instead: range-partition on the
order key (each partition holds a contiguous slice of the order), sort within
partitions, record each row's position, and pin those positions with a
reliable checkpoint.  Partition sizes (one row per partition) are summed into
offsets and broadcast back; the id is start + offset + position within the
partition.  The result depends only on the order, not on how rows are split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.config import ensure_checkpoint_dir, output_partitions

_POSITION_BITS = 33


def in_positions(
    df: DataFrame,
    order_by: Sequence[str | Column],
    num_partitions: int | None = None,
    numbered: Column | None = None,
) -> DataFrame:
    """``df`` cut into ranges of ``order_by``, each row with its position; to be written before it is read.

    Rows where ``numbered`` isn't true are sorted after all others and marked ``_skip``.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    flag = F.coalesce(numbered, F.lit(False)) if numbered is not None else F.lit(True)
    sort = [F.col("_skip"), *keys]
    ranges = df.withColumn("_skip", ~flag).repartitionByRange(num_partitions or output_partitions(df), *sort)
    return ranges.sortWithinPartitions(*sort).withColumn("_pos", F.monotonically_increasing_id())


def range_number() -> Column:
    """The range that a positioned row lies in; ranges are numbered in order, with gaps for empty ones."""
    return F.shiftright(F.col("_pos"), _POSITION_BITS)


def ids_from_positions(written: DataFrame, id_col: str = "patient_id", start: int = 0) -> DataFrame:
    """The written rows of ``in_positions`` with dense ids after ``start``; skipped rows get null."""
    positioned = written.withColumn("_part", range_number())
    sizes = positioned.groupBy("_part").agg(F.count_if(~F.col("_skip")).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so the broadcast side is bounded by the partition count.
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    new_id = (F.lit(start) + F.col("_offset") + local + 1).cast("bigint")
    numbered_rows = positioned.join(F.broadcast(offsets), "_part").withColumn(id_col, F.when(~F.col("_skip"), new_id))
    return numbered_rows.drop("_part", "_pos", "_offset", "_skip")


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "patient_id",
    start: int = 0,
    num_partitions: int | None = None,
    numbered: Column | None = None,
) -> DataFrame:
    """``df`` plus ``id_col`` = start+1, start+2, ... in ``order_by`` order (ascending, nulls first).

    With ``numbered``, only rows where it is true get ids (the others get null)
    and all rows are kept: numbered rows are sorted ahead of the rest, so within
    each partition their positions are their ranks.  One checkpoint then serves
    both the numbered rows and the others.  Rows that tie on the whole order key
    get consecutive ids in arbitrary order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return ids_from_positions(in_positions(df, order_by, num_partitions, numbered).checkpoint(eager=True), id_col, start)


def max_id(df: DataFrame, id_col: str = "patient_id") -> int:
    """Highest id present, 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
