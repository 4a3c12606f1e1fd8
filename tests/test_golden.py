"""Golden values on the boundary feed, computed by hand with decimal arithmetic."""

from __future__ import annotations

import pytest

from cardiolens.functions import bands
from cardiolens.plans import dashboard, extracts, ingest, reports
from tests.fixture import BOUNDARY_LINES, boundary_patients, feed_of


@pytest.fixture(scope="module")
def patients(spark):
    return boundary_patients(spark).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_reasons(spark):
    assessed = ingest.assess_feed(feed_of(spark, BOUNDARY_LINES)).orderBy("line_no")
    reasons = [r["reason"] for r in assessed.collect()]
    assert reasons == [None] * 12 + ["incomplete", "incomplete", "invalid_gender", "out_of_range"]


def test_ids_follow_feed_order(patients):
    assert [r["patient_id"] for r in patients.orderBy("patient_id").collect()] == list(range(1, 13))
    ages = [r["age"] for r in patients.orderBy("patient_id").collect()]
    assert ages == [39, 40, 50, 51, 60, 61, 45, 58, 70, 29, 55, 70]


def test_bands(patients):
    got = rows(
        patients.orderBy("patient_id").select(
            bands.age_group("age"),
            bands.age_category("age"),
            bands.cholesterol_category("cholesterol"),
            bands.bp_category("resting_bp"),
            bands.risk_level("cholesterol", "resting_bp"),
            bands.chest_pain_category("chest_pain_type"),
        )
    )
    assert got == [
        ("Under 40", "Young", "Normal", "Normal", "Low Risk", "Typical Angina"),
        ("40-50", "Middle-aged", "Borderline High", "Prehypertension", "Low Risk", "Atypical Angina"),
        ("40-50", "Middle-aged", "High", "Hypertension", "High Risk", "Non-anginal Pain"),
        ("51-60", "Middle-aged", "High", "Hypertension", "High Risk", "Asymptomatic"),
        ("51-60", "Middle-aged", "High", "Hypertension", "Medium Risk", "Asymptomatic"),
        ("Over 60", "Senior", "High", "Hypertension", "Medium Risk", "Asymptomatic"),
        ("40-50", "Middle-aged", "Borderline High", "Prehypertension", "Medium Risk", "Atypical Angina"),
        ("51-60", "Middle-aged", "Normal", "Normal", "Low Risk", "Non-anginal Pain"),
        ("Over 60", "Senior", "High", "Hypertension", "High Risk", "Asymptomatic"),
        ("Under 40", "Young", "Normal", "Prehypertension", "Medium Risk", "Typical Angina"),
        ("51-60", "Middle-aged", "Borderline High", "Normal", "Medium Risk", "Non-anginal Pain"),
        ("Over 60", "Senior", "High", "Hypertension", "High Risk", "Asymptomatic"),
    ]


def test_disease_distribution(patients):
    assert sorted(rows(reports.disease_distribution(patients))) == [(0, 6, 50.0), (1, 6, 50.0)]


def test_cholesterol_by_age_gender(patients):
    assert rows(reports.cholesterol_by_age_gender(patients)) == [
        ("40-50", "Female", 200.0, 1),
        ("40-50", "Male", 240.0, 2),
        ("51-60", "Female", 230.5, 2),
        ("51-60", "Male", 241.0, 1),
        ("Over 60", "Female", 260.0, 2),
        ("Over 60", "Male", 300.0, 1),
        ("Under 40", "Female", 180.0, 1),
        ("Under 40", "Male", 199.0, 1),
    ]


def test_high_risk_patients(patients):
    assert [r["patient_id"] for r in reports.high_risk_patients(patients).collect()] == [9, 12, 4]


def test_prevalence_by_chest_pain(patients):
    assert rows(reports.prevalence_by_chest_pain(patients)) == [
        (4, 2, 2, 100.0),
        (2, 3, 2, 66.67),
        (3, 3, 2, 66.67),
        (0, 2, 0, 0.0),
        (1, 2, 0, 0.0),
    ]


def test_angina_by_gender(patients):
    assert sorted(rows(reports.angina_by_gender(patients))) == [
        (False, "Female", 50.8, 5, 2),
        (False, "Male", 47.3333, 3, 0),
        (True, "Female", 61.0, 1, 1),
        (True, "Male", 57.0, 3, 3),
    ]


def test_heart_rate_by_decade(patients):
    assert rows(reports.heart_rate_by_decade(patients)) == [
        (20, 195.0, 195, 195, 1),
        (30, 180.0, 180, 180, 1),
        (40, 168.5, 165, 172, 2),
        (50, 151.25, 140, 160, 4),
        (60, 128.0, 125, 131, 2),
        (70, 114.5, 109, 120, 2),
    ]


def test_risk_factor_crosstab(patients):
    assert sorted(rows(reports.risk_factor_crosstab(patients))) == [
        (False, False, 7, 1, 185.57),
        (False, True, 2, 2, 240.5),
        (True, False, 1, 1, 260.0),
        (True, True, 2, 2, 270.5),
    ]


def test_statistics_extract(patients):
    got = rows(extracts.statistics_extract(patients))
    assert len(got) == 9
    assert ("Male", 50, 3, 2, 160.67, 130.67, 148.33) in got


def test_kpi_summary(patients):
    assert rows(dashboard.kpi_summary(patients)) == [(12, 50.0, 52.3, 3)]


def test_empty_table(patients):
    empty = patients.limit(0)
    assert rows(dashboard.kpi_summary(empty)) == [(0, None, None, 0)]
    assert reports.disease_distribution(empty).count() == 0
    assert reports.prevalence_by_chest_pain(empty).count() == 0


def test_null_readings_take_the_last_band(spark):
    one = spark.createDataFrame([(None, None, None)], "cholesterol INT, resting_bp INT, chest_pain_type INT")
    got = rows(
        one.select(
            bands.cholesterol_category("cholesterol"),
            bands.bp_category("resting_bp"),
            bands.chest_pain_category("chest_pain_type"),
            bands.risk_level("cholesterol", "resting_bp"),
        )
    )
    assert got == [("High", "Hypertension", "Asymptomatic", "Low Risk")]
