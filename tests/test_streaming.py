"""Incremental jobs over files that arrive in deliveries, with a restart between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardiolens.plans import extracts, scenarios
from cardiolens.sources.tables import load_table
from cardiolens.streaming.alerts import raise_high_risk_alerts, read_alerts
from cardiolens.streaming.refresh import read_monthly_prevalence, refresh_monthly_prevalence, refresh_statistics
from tests.compare import SQL_DIR, assert_same_rows, duckdb_rows, spark_rows


def test_statistics_stay_equal_to_the_batch_extract(spark, small_dir, tmp_path):
    patients = load_table(spark, small_dir, "patients")
    source, target, checkpoint = (str(tmp_path / d) for d in ("arrivals", "statistics", "checkpoint"))
    first = patients.where(F.col("patient_id") <= 600)
    second = patients.where(F.col("patient_id") > 600)
    first.write.parquet(f"{source}/delivery-1")
    refresh_statistics(spark, source, target, checkpoint)
    _, after_first = spark_rows(spark.read.parquet(target))
    _, want_first = spark_rows(extracts.statistics_extract(first))
    assert_same_rows(after_first, want_first)
    second.write.parquet(f"{source}/delivery-2")
    refresh_statistics(spark, source, target, checkpoint)
    refresh_statistics(spark, source, target, checkpoint)
    _, got = spark_rows(spark.read.parquet(target))
    _, want = spark_rows(extracts.statistics_extract(patients))
    assert_same_rows(got, want)


def test_monthly_prevalence_counts_late_and_resent_exams_once(spark, small_dir, tmp_path):
    staged = load_table(spark, small_dir, "exam_staged")
    source, target, checkpoint = (str(tmp_path / d) for d in ("arrivals", "monthly", "checkpoint"))
    cut = staged.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    staged.where(F.col("received_at") > cut).write.parquet(f"{source}/delivery-1")  # the later half comes first
    refresh_monthly_prevalence(spark, source, target, checkpoint)
    staged.where(F.col("received_at") <= cut).write.parquet(f"{source}/delivery-2")
    refresh_monthly_prevalence(spark, source, target, checkpoint)
    _, got = spark_rows(read_monthly_prevalence(spark, target))
    _, want = spark_rows(scenarios.prevalence_over_time(staged))
    assert_same_rows(got, want)


@pytest.mark.parametrize(("deliveries", "files_per_trigger"), [(1, None), (4, None), (3, 1)])
def test_alerts_do_not_depend_on_the_cut_into_triggers(spark, odd_dir, tmp_path, deliveries, files_per_trigger):
    """Every delivery also brings the one before it again, as copies that must not count."""
    source, target, checkpoint = (str(tmp_path / d) for d in ("arrivals", "alerts", "checkpoint"))
    staged = load_table(spark, odd_dir, "exam_staged")
    cuts = staged.agg(F.percentile_approx("received_at", [i / deliveries for i in range(deliveries + 1)])).first()[0]
    for i in range(deliveries):
        since = cuts[max(i - 1, 0)]
        rows = staged.where((F.col("received_at") <= cuts[i + 1]) & ((F.col("received_at") > since) | F.lit(i < 2)))
        rows.coalesce(1).write.parquet(f"{source}/delivery-{i}")
        raise_high_risk_alerts(spark, source, target, checkpoint, groups=20, files_per_trigger=files_per_trigger)
    cols, got = spark_rows(read_alerts(spark, target))
    want_cols, want = duckdb_rows(odd_dir, (SQL_DIR / "high_risk_alerts_stream.sql").read_text())
    assert cols == want_cols and want
    assert_same_rows(got, want)


def test_alert_when_a_person_enters_the_tier_again(spark, tmp_path):
    """Made-up exams of one person: high, still high, an outdated low one, a current low one, then high again."""
    source, target, checkpoint = (str(tmp_path / d) for d in ("arrivals", "alerts", "checkpoint"))
    days = [(1, 1, 300.0), (2, 2, 300.0), (3, 1, 100.0), (4, 3, 100.0), (5, 4, 300.0), (6, 5, None)]
    rows = [(record, 7, day, record, cholesterol) for record, day, cholesterol in days] + [(8, None, 9, 9, 300.0)]
    exams = spark.createDataFrame(rows, "record_id long, person_id long, day long, hour long, cholesterol double")
    exams = exams.select(
        "record_id", "person_id", F.timestamp_seconds(F.col("day") * 86_400).alias("observed_at"),
        F.timestamp_seconds(F.col("hour") * 3_600 + 10**9).alias("received_at"), "cholesterol", F.lit(150.0).alias("resting_bp"),
    )
    for part in (exams.where("record_id <= 3"), exams.where("record_id > 3")):
        part.write.mode("append").parquet(source)
        raise_high_risk_alerts(spark, source, target, checkpoint, groups=2)
    assert sorted(r["record_id"] for r in read_alerts(spark, target).collect()) == [1, 5]


def test_a_month_is_rewritten_only_when_exams_of_it_arrive(spark, small_dir, tmp_path):
    source, target, checkpoint = (str(tmp_path / d) for d in ("arrivals", "monthly", "checkpoint"))
    staged = load_table(spark, small_dir, "exam_staged")
    early, late = staged.where("observed_at < '2022-01-01'"), staged.where("observed_at >= '2022-01-01'")

    def files() -> dict[str, int]:
        return {str(p): p.stat().st_mtime_ns for p in (tmp_path / "monthly").rglob("*.parquet") if p.parent.name < "month=2022"}

    early.write.parquet(f"{source}/delivery-1")
    refresh_monthly_prevalence(spark, source, target, checkpoint)
    before = files()
    late.write.parquet(f"{source}/delivery-2")
    refresh_monthly_prevalence(spark, source, target, checkpoint)
    assert before and files() == before
    _, got = spark_rows(read_monthly_prevalence(spark, target))
    _, want = spark_rows(scenarios.prevalence_over_time(staged))
    assert_same_rows(got, want)
