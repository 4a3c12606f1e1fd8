"""Each row beside the one before it in a global order, with a single shuffle.

A window per key would put a key with many rows into one task, and a join of the rows with
themselves would shuffle them twice more.  Instead the rows are cut into sorted ranges, and every range is
given the last row of the range before it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.config import ensure_checkpoint_dir
from cardiolens.operators.ids import in_positions, range_number


def with_previous(df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` with a column ``prev_<name>`` for each of its columns: the value in the row before, null in the first row.

    Rows go by ``order_by``, ascending with nulls first; rows that tie on all of it lie in one range.  Of each range, one row reaches Spark's driver.
    """
    names = df.columns
    ensure_checkpoint_dir(df.sparkSession)
    rows = in_positions(df, order_by, num_partitions).checkpoint(eager=True).withColumn("_range", range_number())
    last = rows.groupBy("_range").agg(F.max_by(F.struct(*names), "_pos").alias("row")).orderBy("_range")
    ends = last.select("_range", "row.*").toArrow()
    follows = {number: place for place, number in enumerate(ends["_range"].to_pylist()[1:])}
    ends = ends.select(names)

    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            now = pa.Table.from_batches([batch]).select(names)
            if before is None:
                place = follows.get(batch["_range"][0].as_py())
                nothing = pa.table([pa.nulls(1, f.type) for f in now.schema], schema=now.schema)
                before = nothing if place is None else ends.slice(place, 1).cast(now.schema)
            previous = pa.concat_tables([before, now.slice(0, len(now) - 1)])
            both = pa.table([*now.columns, *previous.columns], names=[*names, *(f"prev_{c}" for c in names)])
            yield from both.combine_chunks().to_batches()
            before = now.slice(len(now) - 1)

    fields = [T.StructField(start + f.name, f.dataType) for start in ("", "prev_") for f in df.schema.fields]
    return rows.select(*names, "_range").mapInArrow(shifted, T.StructType(fields))
