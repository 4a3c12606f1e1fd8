"""Reading delivered feed files, staged files and extracts; filter states."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardiolens.config import run_dir
from cardiolens.functions import measures as M
from cardiolens.operators import filters
from cardiolens.plans import extracts, ingest
from cardiolens.sources.csv import read_csv, read_extract, read_staged_csv, write_csv
from cardiolens.sources.feed import read_raw_feed
from cardiolens.sources.tables import load_table
from tests.fixture import BOUNDARY_LINES


def test_raw_feed_files_number_lines_per_file(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.csv").write_text("\n".join(BOUNDARY_LINES[:10]) + "\n")
    (folder / "b.csv").write_text("\r\n".join(BOUNDARY_LINES[10:]) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        feed = read_raw_feed(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in feed:
        by_file.setdefault(os.path.basename(r["batch_file"]), []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.csv"]) == list(enumerate(BOUNDARY_LINES[:10], 1))
    assert sorted(by_file["b.csv"]) == list(enumerate(BOUNDARY_LINES[10:], 1))
    assert len({r["line_id"] for r in feed}) == len(BOUNDARY_LINES)
    patients, rejects = ingest.prepare_patients(read_raw_feed(spark, str(folder)))
    assert patients.count() == 12 and rejects.count() == 4


def test_staged_csv_first_existing_path(spark, small_dir):
    staged = load_table(spark, small_dir, "exam_staged").limit(50)
    path = f"{run_dir(spark, 'staged_csv')}/staged"
    write_csv(staged, path)
    back = read_staged_csv(spark, f"{path}_missing", path)
    assert back.columns[:2] == ["age", "gender"] and back.count() == 50
    with pytest.raises(FileNotFoundError):
        read_staged_csv(spark, f"{path}_missing")


def test_read_extract_by_kind(spark, small_dir):
    patients = load_table(spark, small_dir, "patients")
    out = run_dir(spark, "extract_kind")
    extracts.export_extracts(patients, out)
    demo = read_extract(spark, f"{out}/demographics", "demographics")
    assert demo.columns == ["patient_id", "age", "gender", "age_group", "has_disease"]
    assert demo.count() == patients.count()
    stats = read_extract(spark, f"{out}/statistics", "statistics")
    assert stats.count() == extracts.statistics_extract(patients).count()


def test_filter_state_is_one_conjunction(spark, small_dir):
    patients = load_table(spark, small_dir, "patients")
    state = filters.FilterState(age_min=40, age_max=60, gender="Male", disease_status="With Disease", risk_levels=("High Risk",))
    got = filters.apply_filters(patients, state)
    want = (
        patients.where(F.col("age").between(40, 60) & (F.col("gender") == "Male") & (F.col("target") == 1))
        .where((F.col("cholesterol") > 240) & (F.col("resting_bp") > 140))
    )
    assert sorted(got.collect()) == sorted(want.collect())
    assert filters.apply_filters(patients, filters.FilterState()).count() == patients.count()
    assert filters.filter_risk_level(patients, []).count() == 0
    spans = filters.apply_filters(patients, filters.SLIDER_SPANS)
    assert spans.where(~F.col("cholesterol").between(100, 400)).count() == 0


def test_segment_summary_counts_add_up(spark, small_dir):
    patients = load_table(spark, small_dir, "patients")
    seg = M.segment_summary(patients, ["gender", "target"], [M.patient_count().alias("n")])
    assert seg.agg(F.sum("n")).first()[0] == patients.count()


def test_dashboard_filters_reach_the_scan(spark, small_dir):
    patients = load_table(spark, small_dir, "patients")
    state = filters.FilterState(age_min=40, age_max=60, cholesterol_min=100, gender="Male")
    plan = filters.apply_filters(patients, state)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(age,40)" in plan and "LessThanOrEqual(age,60)" in plan
    assert "EqualTo(gender,Male)" in plan and "GreaterThanOrEqual(cholesterol,100)" in plan


def test_csv_quotes_text_and_keeps_nulls(spark, tmp_path):
    from pyspark.sql import types as T

    # Made-up clinic names with separators, quotes and blanks.
    rows = [(1, 'North, "Main" Clinic', True), (2, "", False), (3, None, None), (4, "  padded  ", True)]
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("flag", T.BooleanType())]
    )
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "quoted")
    write_csv(df, path)
    back = read_csv(spark, path, T.StructType([schema[0], schema[1], T.StructField("flag", T.IntegerType())]))
    got = sorted(tuple(r) for r in back.collect())
    # Empty fields mean null in these files, so the empty name reads back as null.
    assert got == [(1, 'North, "Main" Clinic', 1), (2, None, 0), (3, None, None), (4, "  padded  ", 1)]
