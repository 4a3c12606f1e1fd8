"""Rows beside the row before them, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from cardiolens.operators.neighbours import with_previous
from cardiolens.plans import scenarios
from cardiolens.sources.tables import load_table


@pytest.mark.parametrize("parts", [1, 7, 300])
def test_every_row_sees_the_one_before_it(spark, parts):
    """One key holds most rows, so it spans ranges; with 300 ranges, many are empty."""
    draw = random.Random(4)
    rows = [(draw.choice([None, 1, 1, 1, 1, 2]), i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), draw.choice([None, "x", "y"])) for i in range(200)]
    draw.shuffle(rows)
    got = with_previous(spark.createDataFrame(rows, "k long, i int, t timestamp, s string"), ["k", "i"], parts)
    assert got.columns == ["k", "i", "t", "s", "prev_k", "prev_i", "prev_t", "prev_s"]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = [row + before for row, before in zip(rows, [(None,) * 4, *rows[:-1]], strict=True)]
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1])) == want
    assert with_previous(got.select("k", "i").limit(0), ["k"]).count() == 0


def test_progress_shuffles_the_exams_once(spark, small_dir):
    plan = scenarios.risk_progress(load_table(spark, small_dir, "exam_staged"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan  # what follows the one range partitioning
