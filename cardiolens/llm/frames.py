"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.config import ensure_checkpoint_dir
from cardiolens.operators.lookup import sized_broadcast

# ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps and lost executors reread it.

    Its shuffle files aren't needed after that and are removed at once; else they fill disks until the driver collects garbage.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new frame, as the setting counts when one is made
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def unused(name: str, taken: list[str]) -> str:
    """``name``, with underscores added until no column of ``taken`` has it (case-insensitively)."""
    low = {c.lower() for c in taken}
    while name.lower() in low:
        name = f"_{name}"
    return name


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``max_bytes`` bytes: first and last index, their UTF-8 bytes, and text offsets.

    Nulls count as empty texts.  A single longer text forms a run of its own, so the
    memory a caller needs beside the batch follows ``max_bytes`` or the longest text.
    """
    texts = texts.fill_null("") if texts.null_count else texts
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


ROW_KEY = "row_key"


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of id and text, by which decisions made without the text find their rows again."""
    return docs.withColumn(ROW_KEY, F.xxhash64("doc_id", "text"))


def kept_rows(keyed: DataFrame, marked: DataFrame) -> DataFrame:
    """Rows of ``keyed`` whose key is marked ``kept``, without the keys; of rows repeated under one key, one stays if any was dropped.

    Dropped keys are joined, as they are few, so that texts are only shuffled where those exceed a million.
    """
    keys = saved(marked.groupBy(ROW_KEY).agg(F.max("kept").alias("kept"), F.min("kept").alias("whole")).where("not whole"))
    rest = keyed.join(sized_broadcast(keys.select(ROW_KEY), 1_000_000), ROW_KEY, "left_anti")
    repeated = keys.where("kept").select(ROW_KEY)
    if not repeated.isEmpty():
        again = keyed.join(sized_broadcast(repeated, 1_000_000), ROW_KEY, "left_semi")
        rest = rest.unionByName(again.dropDuplicates([ROW_KEY]))
    return rest.drop(ROW_KEY)
