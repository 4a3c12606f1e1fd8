"""Sinks, sources, layouts and load bookkeeping."""

from __future__ import annotations

import glob
import os
import random
import uuid

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardiolens.config import run_dir
from cardiolens.operators.ids import max_id
from cardiolens.plans import dashboard, extracts, ingest, jobs, presets
from cardiolens.operators import filters
from cardiolens.sources.csv import flags_as_ints, read_csv, write_csv
from cardiolens.sources.layout import hilbert_order, read_clustered, write_clustered
from cardiolens.sources.store import PatientStore
from cardiolens.sources.tables import load_table


def new_store(spark, job):
    return PatientStore(f"test_{uuid.uuid4().hex[:10]}", location=f"{run_dir(spark, job)}/store")


def test_ids_do_not_depend_on_partitioning(spark, mid_dir):
    staged = load_table(spark, mid_dir, "exam_staged")
    a = ingest.staged_ids(staged, 100)
    b = ingest.staged_ids(staged.repartition(3), 100)
    got_a = sorted(tuple(r) for r in a.collect())
    got_b = sorted(tuple(r) for r in b.collect())
    assert got_a == got_b
    ids = [r[0] for r in got_a]
    assert ids == list(range(101, 101 + staged.count()))


def test_audit_accounts_for_every_line(spark, odd_dir):
    counts = {r["measure"]: r["line_count"] for r in jobs.load_audit(spark, odd_dir).collect()}
    assert len(counts) == 6
    assert counts["read"] == sum(v for k, v in counts.items() if k != "read")


def test_feed_rerun_loads_nothing_twice(spark, small_dir):
    store = new_store(spark, "rerun")
    feed = load_table(spark, small_dir, "exam_feed")
    first = ingest.load_feed(spark, feed, store)
    second = ingest.load_feed(spark, feed, store)
    assert first.counts["read"] == feed.count()
    assert second.counts["read"] == 0
    assert spark.table(store.patients).count() == first.counts["loaded"]
    ledger = spark.table(store.ledger)
    assert ledger.count() == ledger.select("line_id").distinct().count() == feed.count()
    reports = spark.table(store.reports).where(F.col("load_id") == first.load_id).collect()
    assert {r["measure"]: r["line_count"] for r in reports} == first.counts
    quarantined = spark.table(store.quarantine).count()
    assert quarantined == first.counts["read"] - first.counts["loaded"]


def test_staging_reports_profile(spark, small_dir):
    from cardiolens.plans.staging import stage_feed

    feed = load_table(spark, small_dir, "exam_feed")
    report = stage_feed(feed, f"{run_dir(spark, 'stage_test')}/staged")
    prof = report.profile.collect()
    assert len(prof) == 15 and {r["row_count"] for r in prof} == {report.rows.count()}
    assert report.malformed + report.rows.count() == feed.count()
    assert {r["malformed_left_out"] for r in prof} == {report.malformed}


def test_store_setup_keeps_rows(spark, small_dir):
    store = new_store(spark, "setup")
    store.create(spark)
    spark.table(store.patients).unionByName(load_table(spark, small_dir, "patients").limit(5)).write.mode(
        "append"
    ).saveAsTable(store.patients)
    store.create(spark)
    store.refresh(spark)
    assert spark.table(store.patients).count() == 5
    cols = [tuple(r) for r in store.columns(spark).collect()]
    assert cols[0] == (1, "patient_id", "bigint", True) and cols[10] == (11, "oldpeak", "decimal(3,1)", False)
    assert [c[1] for c in cols if c[3]] == ["patient_id", "age", "gender", "target"]


def test_export_extracts(spark, small_dir):
    patients = load_table(spark, small_dir, "patients")
    out = run_dir(spark, "export_test")
    counts = {r["extract"]: r["row_count"] for r in extracts.export_extracts(patients, out).collect()}
    assert counts["master"] == patients.count() == counts["demographics"] == counts["risk_factors"]
    assert counts["statistics"] == extracts.statistics_extract(patients).count()
    con = duckdb.connect()
    files = glob.glob(f"{out}/risk_factors/*.csv")
    header = open(files[0]).readline().strip()
    assert header.split(",")[:3] == ["patient_id", "age", "gender"]
    flags = con.execute(
        f"SELECT DISTINCT fasting_blood_sugar FROM read_csv_auto('{out}/risk_factors/*.csv', header=true)"
    ).fetchall()
    assert {f[0] for f in flags} <= {0, 1, None}
    with pytest.raises(Exception):
        extracts.export_extracts(patients.limit(3), out)
    extracts.export_extracts(patients.limit(3), out, replace=True)
    assert spark.read.csv(f"{out}/master", header=True).count() == 3


def test_csv_round_trip_and_header_check(spark, small_dir):
    master = extracts.master_extract(load_table(spark, small_dir, "patients"))
    path = f"{run_dir(spark, 'roundtrip_test')}/master"
    write_csv(master, path)
    back = read_csv(spark, path, flags_as_ints(master).schema)
    assert sorted(back.collect()) == sorted(flags_as_ints(master).collect())
    wrong = flags_as_ints(master).withColumnRenamed("age", "years").schema
    with pytest.raises(Exception):
        read_csv(spark, path, wrong).collect()


def test_clustered_layout_prunes_and_orders(spark, small_dir):
    patients = load_table(spark, small_dir, "patients")
    path = f"{run_dir(spark, 'cluster_test')}/patients"
    write_clustered(patients, path)
    back = read_clustered(spark, path)
    assert back.schema == patients.schema or [f.name for f in back.schema] == patients.columns
    assert sorted(back.collect()) == sorted(patients.collect())
    assert {d for d in os.listdir(path) if d.startswith("gender=")} == {"gender=Female", "gender=Male"}
    plan = back.where(F.col("gender") == "Male")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(gender" in plan
    for f in glob.glob(f"{path}/gender=*/target=*/*.parquet")[:5]:
        rows = spark.read.parquet(f).select("age", "cholesterol").collect()
        keys = [(r[0], -1 if r[1] is None else r[1]) for r in rows]
        assert keys == sorted(keys)


def test_population_estimate_within_five_percent(spark, mid_dir):
    from cardiolens.plans import scenarios

    staged = load_table(spark, mid_dir, "exam_staged")
    clinics = load_table(spark, mid_dir, "clinics")
    est = {r["region"]: r["persons_estimate"] for r in scenarios.population_by_region(staged, clinics).collect()}
    usable = staged.where(scenarios.usable(staged)).join(scenarios.clinic_lookup(clinics), "clinic_id", "left")
    exact = {r["region"]: r["n"] for r in usable.groupBy("region").agg(F.count_distinct("person_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for region, n in exact.items():
        assert abs(est[region] - n) <= 0.05 * n


def test_preset_datasets_equal_one_preset_at_a_time(spark, small_dir):
    patients = load_table(spark, small_dir, "patients")
    saved = load_table(spark, small_dir, "filter_presets")
    out = run_dir(spark, "datasets_test")
    sizes = {(r[0], r[1]): r[2] for r in presets.refresh_datasets(patients, saved, out).collect()}
    assert len(sizes) == saved.count() * len(dashboard.DATASETS)
    for preset in saved.collect()[:4]:
        chosen = filters.tag_presets(patients, saved.where(F.col("preset_id") == preset["preset_id"]))
        for name in dashboard.DATASETS:
            want = 1 if name == "kpi_summary" else dashboard.build_dataset(name, chosen.drop("preset_id")).count()
            assert sizes[(preset["preset_id"], name)] == want, name


def meets(patient, preset) -> bool:
    """The rule for one patient and one preset, in plain Python."""
    chol, bp = patient["cholesterol"], patient["resting_bp"]
    high = chol is not None and bp is not None and chol > 240 and bp > 140
    medium = (chol is not None and chol > 200) or (bp is not None and bp > 120)
    tier = "High Risk" if high else "Medium Risk" if medium else "Low Risk"
    status = "With Disease" if patient["target"] == 1 else "Without Disease"
    for value, low, high in ((patient["age"], "age_min", "age_max"), (chol, "cholesterol_min", "cholesterol_max"), (bp, "bp_min", "bp_max")):
        for bound, sign in ((preset[low], 1), (preset[high], -1)):
            if bound is not None and (value is None or sign * value < sign * bound):
                return False
    chosen = preset["risk_levels"]
    return preset["gender"] in (None, "All", patient["gender"]) and preset["disease_status"] in (None, "All", status) and (chosen is None or tier in chosen)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_presets_match_by_brute_force(spark, request, folder):
    """The saved presets, and 200 made-up ones that fill several bitmaps."""
    patients = load_table(spark, request.getfixturevalue(folder), "patients").limit(700)
    saved = load_table(spark, request.getfixturevalue(folder), "filter_presets")
    draw = random.Random(8)

    def bounds(low: int, high: int) -> list[int | None]:
        return [draw.choice([None, draw.randint(low, high)]) for _ in range(2)]

    made = [
        (1000 + i, "made up", *bounds(20, 80), *bounds(0, 400), *bounds(80, 200), draw.choice([None, "All", "Male", "Female", "x'"]),
         draw.choice([None, "All", "With Disease", "Without Disease", "?"]), draw.choice([None, [], ["Low Risk"], ["High Risk", "Medium Risk"]]))
        for i in range(200)
    ]
    names = "preset_id preset_name age_min age_max cholesterol_min cholesterol_max bp_min bp_max gender disease_status risk_levels".split()
    presets_made = spark.createDataFrame(made, saved.select(*names).schema)
    rows = patients.collect()
    for listed in (saved, presets_made, saved.limit(0)):
        want = {(p["preset_id"], r["patient_id"]) for p in listed.collect() for r in rows if meets(r, p)}
        assert {tuple(r) for r in filters.tag_presets(patients, listed).select("preset_id", "patient_id").collect()} == want
    assert filters.preset_membership(patients, saved).count() == len(rows)


def test_selections_match_by_brute_force(spark, small_dir):
    """Made-up picks: 90 selections of up to three, so that one selection's picks lie in two bitmaps."""
    patients = load_table(spark, small_dir, "patients").select("patient_id", "age", "gender").limit(300)
    patients = patients.withColumn("gender", F.when(F.col("patient_id") % 10 > 0, F.col("gender")))
    draw = random.Random(9)
    groups = {"under 40": range(40), "40-50": range(40, 51), "51-60": range(51, 61), "over 60": range(61, 200)}
    picks = [
        (i, draw.choice([None, *groups]), draw.choice([None, "male", "female", "other"]))
        for i in range(90)
        for _ in range(draw.randint(1, 3))
    ]
    made = [(i, group and f" {group.title()}", gender and gender.upper()) for i, group, gender in picks]
    selections = spark.createDataFrame(made, "selection_id long, age_group string, gender string")
    want = {
        (i, r["patient_id"])
        for i, group, gender in picks
        for r in patients.collect()
        if (group is None or r["age"] in groups[group]) and (gender is None or (r["gender"] or "").lower() == gender)
    }
    got = [tuple(r) for r in filters.cross_filter(patients, selections).collect()]
    assert set(got) == want and len(got) == len(want)
    flags = filters.highlight(patients, selections).collect()
    assert {(r[0], r[1]) for r in flags if r[2]} == want and len(flags) == 90 * 300
    assert filters.cross_filter(patients, selections.limit(0)).count() == filters.highlight(patients, selections.limit(0)).count() == 0


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name",
    ["kpi_summary", "story_summary", "risk_segments", "regional_prevalence", "parse_raw_feed", "factor_correlation"],
)
def test_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan(spark, small_dir):
    plan = jobs.high_risk_patients(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cholesterol), IsNotNull(resting_bp), IsNotNull(age), GreaterThan(cholesterol,240)" in plan
    assert "ReadSchema: struct<patient_id:bigint,age:int,gender:string,resting_bp:int,cholesterol:int,max_heart_rate:int,target:int>" in plan


def test_max_id_of_empty_table(spark, small_dir):
    assert max_id(load_table(spark, small_dir, "patients").limit(0)) == 0


def test_feed_load_recovers_after_a_stop(spark, small_dir, monkeypatch):
    feed = load_table(spark, small_dir, "exam_feed")
    clean = new_store(spark, "clean_load")
    want = sorted(tuple(r) for r in ingest.load_feed(spark, feed, clean).loaded.drop("created_at").collect())

    store = new_store(spark, "stopped_load")
    real = ingest.append_patients

    def stop(*args, **kwargs):
        raise RuntimeError("stopped while appending")

    monkeypatch.setattr(ingest, "append_patients", stop)
    with pytest.raises(RuntimeError):
        ingest.load_feed(spark, feed, store)
    monkeypatch.setattr(ingest, "append_patients", real)
    store.refresh(spark)
    assert spark.table(store.patients).count() == 0
    assert spark.table(store.ledger).count() == feed.count()

    again = ingest.load_feed(spark, feed, store)
    assert again.counts["read"] == 0
    got = sorted(tuple(r) for r in spark.table(store.patients).drop("created_at").collect())
    assert got == want
    assert spark.table(store.quarantine).count() == feed.count() - len(want)
    assert spark.table(store.reports).select("load_id").distinct().count() == 2


def test_sinks_keep_existing_output_unless_asked(spark, small_dir):
    patients = load_table(spark, small_dir, "patients").limit(20)
    path = f"{run_dir(spark, 'keep_output')}/patients"
    write_clustered(patients, path)
    with pytest.raises(Exception):
        write_clustered(patients, path)
    write_clustered(patients.limit(5), path, replace=True)
    assert read_clustered(spark, path).count() == 5


@pytest.mark.parametrize(("column", "low", "high"), [("age", 50, 53), ("cholesterol", 200, 215)])
def test_a_filter_on_either_column_skips_most_row_groups(spark, mid_dir, column, low, high):
    path = f"{run_dir(spark, 'curve')}/patients"
    patients = load_table(spark, mid_dir, "patients")
    write_clustered(patients, path, num_files=256)
    ranges = []
    for file in glob.glob(f"{path}/gender=*/target=*/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        place = meta.schema.names.index(column)
        ranges += [meta.row_group(i).column(place).statistics for i in range(meta.num_row_groups)]
    read = [s for s in ranges if s is None or not s.has_min_max or (s.min <= high and s.max >= low)]
    assert len(ranges) > 200 and len(read) < len(ranges) / 3, (len(read), len(ranges))
    assert read_clustered(spark, path).where(F.col(column).between(low, high)).count() == patients.where(F.col(column).between(low, high)).count()


def test_hilbert_curve_visits_neighbours():
    for bits in (1, 2, 6):
        side, places = 1 << bits, hilbert_order(bits)
        cells = sorted(range(side * side), key=places.__getitem__)
        assert sorted(places) == list(range(side * side))
        assert all(abs(a // side - b // side) + abs(a % side - b % side) == 1 for a, b in zip(cells, cells[1:]))
