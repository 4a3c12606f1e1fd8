"""Edge cases of rounding, parsing, typing and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from cardiolens.functions import bands
from cardiolens.functions import measures as M
from cardiolens.functions.parsing import parse_feed
from cardiolens.plans import ingest
from tests.fixture import feed_of


def test_exact_percent_and_mean(spark):
    df = spark.createDataFrame([(23, 160), (148, 299), (1, 8), (0, 5)], "n BIGINT, d BIGINT")
    got = [tuple(r) for r in df.select(M.percent("n", "d", 2), M.rounded_ratio("n", "d", 2)).collect()]
    assert got == [(14.38, 0.14), (49.5, 0.49), (12.5, 0.13), (0.0, 0.0)]
    assert df.select(M.rounded_ratio(F.lit(-1), F.lit(8), 2)).first()[0] == -0.13
    assert df.select(M.rounded_ratio(F.lit(1), F.lit(0), 2)).first()[0] is None


def test_parse_marks_malformed_lines(spark):
    # Made-up feed lines: a header, wrong field counts, text, an empty line and spaced separators.
    lines = [
        "Age,Sex,PainCode,RestBP,Chol,FBS,RestECG,PeakHR,ExAngina,STDep,STSlope,Vessels,Thal,Grade",
        "63,1,3,141,219,1,0,150,0,1.7,0,0,1",
        "63,1,3,141,219,1,0,150,0,1.7,0,0,1,1,1",
        "sixty,1,3,141,219,1,0,150,0,1.7,0,0,1,1",
        "6 3,1,3,141,219,1,0,150,0,1.7,0,0,1,1",
        "",
        "63, 1, 3, 141, 219, 1, 0, 150, 0, 1.7, 0, NA, ?, 1",
        "62.5,1,3,141,219.0,1,0,150,0,1.7,0,,1,1",
    ]
    parsed = parse_feed(feed_of(spark, lines)).orderBy("line_id").collect()
    assert [r["malformed"] for r in parsed] == [True, True, True, True, True, True, False, False]
    assert all(r["age"] is None for r in parsed[:6])
    assert parsed[6]["resting_bp"] == 141.0 and parsed[6]["num_major_vessels"] is None and parsed[6]["thal"] is None
    assert parsed[7]["age"] == 62.5 and parsed[7]["num_major_vessels"] is None


def test_typing_rounds_half_away_and_checks_oldpeak(spark):
    # Made-up feed lines on the rounding edges.
    lines = [
        "62.5,1,3,141,219,1,0,150,0,99.94,0,0,3,3",
        "62.4,0,3,141,219,0,0,150,1,99.95,0,0,3,0",
        "62.5,1,3,141,219,1,0,150,0,-99.96,0,0,3,3",
    ]
    assessed = ingest.assess_feed(feed_of(spark, lines)).orderBy("line_id").collect()
    assert [r["reason"] for r in assessed] == [None, "out_of_range", "out_of_range"]
    loaded = ingest.number_and_type(
        ingest.assess_feed(feed_of(spark, lines)).where("reason IS NULL"), ingest.FEED_ORDER, 0, None
    ).first()
    assert loaded["age"] == 63 and str(loaded["oldpeak"]) == "99.9"
    assert loaded["target"] == 1 and loaded["gender"] == "Male" and loaded["fasting_blood_sugar"] is True


def test_cholesterol_status_differs_from_category_on_fractions(spark):
    df = spark.createDataFrame([(239.5,), (float("nan"),), (None,)], "c DOUBLE")
    got = [tuple(r) for r in df.select(bands.cholesterol_category("c"), bands.cholesterol_status("c")).collect()]
    assert got[0] == ("High", "Borderline High")
    assert got[1][1] == "High" and got[2] == ("High", "High")


def test_bmi_edges(spark):
    df = spark.createDataFrame([(18.4,), (18.5,), (25.0,), (30.0,), (None,)], "b DOUBLE")
    assert [r[0] for r in df.select(bands.bmi_category("b")).collect()] == [
        "Underweight",
        "Normal",
        "Overweight",
        "Obese",
        "Obese",
    ]


def test_nan_compares_false_in_risk_level(spark):
    df = spark.createDataFrame([(float("nan"), 150.0), (250.0, float("nan"))], "c DOUBLE, b DOUBLE")
    assert [r[0] for r in df.select(bands.risk_level("c", "b")).collect()] == ["Medium Risk", "Medium Risk"]


def test_general_forms_of_the_scenarios(spark):
    import os

    from cardiolens.plans import dashboard, scenarios
    from cardiolens.sources.tables import load_table

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    patients = load_table(spark, data, "patients")
    tier = bands.risk_level("cholesterol", "resting_bp") == "High Risk"
    kpi = dashboard.kpi_summary(patients, high_risk=tier).first()
    assert kpi["high_risk_patients"] == patients.where(tier).count()
    staged = load_table(spark, data, "exam_staged")
    yearly = scenarios.prevalence_over_time(staged, grain="year")
    monthly = scenarios.prevalence_over_time(staged)
    assert yearly.columns[0] == "year"
    assert yearly.agg(F.sum("exams")).first()[0] == monthly.agg(F.sum("exams")).first()[0]
    by_gender = scenarios.risk_segments(staged, min_size=1, dims={"gender": bands.gender_label("gender")})
    assert by_gender.agg(F.sum("exams")).first()[0] == monthly.agg(F.sum("exams")).first()[0]


def test_accepted_and_refused_cover_every_row(spark):
    import os

    from cardiolens.operators.cleaning import accepted_and_refused
    from cardiolens.sources.tables import load_table

    staged = load_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "exam_staged")
    accepted, refused = accepted_and_refused(staged)
    assert accepted.count() + refused.count() == staged.count()
    assert "reason" not in accepted.columns
    assert {r[0] for r in refused.select("reason").distinct().collect()} <= {"incomplete", "invalid_gender", "out_of_range"}
