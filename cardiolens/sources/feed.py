"""Reading raw feed files as clinics deliver them: headerless text, one exam per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.operators.lookup import sized_broadcast

LINE_BITS = 25  # of a line id, for the line's number; the others identify the delivery


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the delivered files under ``path`` in the feed table's shape.

    ``batch_file`` is the file's path, ``received_at`` its modification time and
    ``line_no`` the 1-based position of the line in its file.  ``line_id`` follows
    from these three, so a line keeps it on every read and no other delivery has
    it; it increases within a file.  A large file is read by several tasks, so line numbers are
    computed without gathering a file in one place: each split's lines are
    counted, the counts of earlier splits of the same file are summed (one row
    per split), and that offset is joined back.
    """
    lines = spark.read.text(path).select(
        F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("_metadata.file_path").alias("batch_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.monotonically_increasing_id().alias("line_id"),
    )
    splits = lines.groupBy("batch_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("line_id").alias("_first")
    )
    earlier = Window.partitionBy("batch_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "batch_file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = lines.join(sized_broadcast(offsets), ["batch_file", "_block"])
    line_no = F.col("_before") + F.col("line_id") - F.col("_first") + 1
    delivery = F.shiftright(F.xxhash64("batch_file", "received_at"), LINE_BITS + 1).bitwiseAND(F.lit((1 << (63 - LINE_BITS)) - 1))
    return numbered.select(
        (F.shiftleft(delivery, LINE_BITS) + line_no).alias("line_id"),
        "batch_file",
        line_no.cast("int").alias("line_no"),
        F.lit(None).cast("bigint").alias("clinic_id"),
        "received_at",
        "line",
    )
