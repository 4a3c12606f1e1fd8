"""Loads that stop midway, deliveries read one after the other, and readings at the limits of their type."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardiolens.config import run_dir
from cardiolens.plans import deliveries, ingest, scenarios
from cardiolens.sources.feed import read_raw_feed
from cardiolens.sources.tables import load_table
from tests.test_io_and_layout import new_store


def loaded_lines(feed):
    return ingest.assess_feed(feed).where("reason is null").count()


def test_half_written_append_is_completed_whatever_came_between(spark, small_dir, monkeypatch):
    feed = load_table(spark, small_dir, "exam_feed")
    first, second = feed.where("line_id % 2 = 0"), feed.where("line_id % 2 = 1")
    staged = load_table(spark, small_dir, "exam_staged")
    store, append = new_store(spark, "half_written"), ingest.append_patients

    def half(patients, target):
        append(patients.where("patient_id % 2 = 0"), target)
        raise RuntimeError("stopped while appending")

    monkeypatch.setattr(ingest, "append_patients", half)
    with pytest.raises(RuntimeError):
        ingest.load_feed(spark, first, store)
    monkeypatch.setattr(ingest, "append_patients", append)
    more = ingest.load_staged(spark, staged, store).counts["loaded"]
    ingest.load_feed(spark, second, store)
    ingest.load_feed(spark, first, store)
    store.refresh(spark)
    ids = spark.table(store.patients).select("patient_id")
    assert ids.count() == ids.distinct().count() == loaded_lines(feed) + more


def test_lines_keep_their_ids_and_folders_differ(spark, tmp_path):
    for name, age in (("a", 51), ("b", 52)):  # made-up exam lines
        (tmp_path / name).mkdir()
        (tmp_path / name / "exams.csv").write_text("".join(f"{age},1,2,120,{200 + i},0,1,150,0,1.0,2,0,3,0\n" for i in range(16)))
    store = new_store(spark, "two_folders")
    read = [ingest.load_feed(spark, read_raw_feed(spark, str(tmp_path / n)), store).counts["read"] for n in ("a", "b", "a")]
    assert read == [16, 16, 0]


def test_correlation_of_extreme_readings(spark, small_dir):
    schema = load_table(spark, small_dir, "patients").schema
    rows = [{"age": i, "resting_bp": 2**31 - 1 - i, "cholesterol": None if i == 4 else 2 * i, "gender": "Male", "target": 0} for i in range(5)]
    patients = spark.createDataFrame([[r.get(c) for c in schema.names] for r in rows], schema)
    got = {(r["factor_a"], r["factor_b"]): (r["n_pairs"], r["correlation"]) for r in scenarios.factor_correlation(patients).collect()}
    assert len(got) == 21 and got["age", "resting_bp"] == (5, pytest.approx(-1)) and got["age", "cholesterol"] == (4, pytest.approx(1))
    assert got["age", "target"] == (5, None)


def test_refusals_per_month_add_up(spark, small_dir):
    feed, clinics = load_table(spark, small_dir, "exam_feed"), load_table(spark, small_dir, "clinics")
    months = deliveries.refusals_by_clinic_month(feed, clinics)
    total = months.agg(F.sum("lines_read"), F.sum("lines_refused")).first()
    assert tuple(total) == (feed.count(), feed.count() - loaded_lines(feed))
    assert months.count() == months.select("clinic_id", "month").distinct().count()


def test_one_common_combination_is_spread_over_files(spark, small_dir):
    from cardiolens.sources.layout import read_clustered, write_clustered

    patients = load_table(spark, small_dir, "patients")
    same = patients.withColumns({"gender": F.lit("Male"), "target": F.lit(0), "age": F.lit(50), "cholesterol": F.lit(0)})
    path = f"{run_dir(spark, 'common')}/patients"
    write_clustered(same, path)
    assert read_clustered(spark, path).select(F.input_file_name()).distinct().count() > 3


@pytest.mark.parametrize("stopped", ["append_ledger", "append_patients", "record_load"])
def test_a_stopped_load_finishes_without_its_lines(spark, small_dir, monkeypatch, stopped):
    """The step leaves half of its rows, if it has any, and the next load is given no line."""
    feed = load_table(spark, small_dir, "exam_feed")
    whole, store = new_store(spark, "whole"), new_store(spark, f"stopped_{stopped}")
    want = ingest.load_feed(spark, feed, whole)
    step = getattr(ingest, stopped)

    def half(*args):
        if stopped != "record_load":
            step(args[0].where("patient_id % 2 = 0"), *args[1:])
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(ingest, stopped, half)
        with pytest.raises(RuntimeError):
            ingest.load_feed(spark, feed, store)
    assert ingest.load_feed(spark, feed.limit(0), store).counts["read"] == 0
    for a, b in ((whole.patients, store.patients), (whole.quarantine, store.quarantine), (whole.ledger, store.ledger)):
        rows = [sorted(map(str, spark.table(t).drop("created_at", "load_id").collect())) for t in (a, b)]
        assert rows[0] == rows[1] and rows[0]
    reports = spark.table(store.reports).groupBy("measure").agg(F.sum("line_count")).collect()
    assert dict(map(tuple, reports)) == want.counts
    assert spark.table(store.patients).select("created_at").distinct().count() == 1
