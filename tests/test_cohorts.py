"""Follow-up of people after their first exam, repeated patients and the risk model, on invented rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardiolens.plans import cohorts, risk_model
from cardiolens.schema import READING_COLUMNS
from cardiolens.sources.tables import load_table
from tests.conftest import data_root

EXAM = "record_id long, person_id long, observed_at timestamp, cholesterol double, resting_bp double, target double"


def at(month: int, day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2021, month, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def followed(spark):
    """Persons 1 to 4 start healthy at low risk, 5 starts with disease; one exam was sent twice and one has no outcome."""
    nan = float("nan")
    rows = [(1, 1, at(1, 31), 150.0, 110.0, 0.0), (2, 1, at(2, 1), 150.0, 110.0, 2.0), (2, 1, at(2, 1), 150.0, 110.0, 2.0)]
    rows += [(3, 2, at(1, 1), None, nan, 0.0), (4, 2, at(1, 11, 23), 250.0, 150.0, 1.0), (5, 3, at(1, 1), 150.0, 110.0, 0.0)]
    rows += [(6, 3, at(1, 6), 150.0, 110.0, 0.0), (7, 3, at(3, 1), 150.0, 110.0, nan), (8, 4, at(2, 1), 150.0, 110.0, 0.0)]
    rows += [(9, 4, at(2, 11), 150.0, 110.0, 0.0), (10, 5, at(2, 1), 150.0, 110.0, 3.0)]
    return spark.createDataFrame(rows, EXAM)


def test_cohort_followup(followed):
    got = {tuple(r) for r in cohorts.cohort_followup(followed).collect()}
    first, second = dt.date(2021, 1, 1), dt.date(2021, 2, 1)
    assert got == {(first, 0, 3, 3, 1, 1.0), (first, 1, 3, 1, 1, 1 / 3), (first, 2, 3, 1, 0, 1 / 3), (second, 0, 2, 2, 1, 1.0)}


def test_disease_free_survival(followed):
    """Four people at risk: an event after 1 day, one leaves after 5, an event after 10 with two left."""
    got = sorted(tuple(r) for r in cohorts.disease_free_survival(followed).collect())
    assert got == [("Low Risk", 1, 4, 1, 0.75), ("Low Risk", 10, 2, 1, 0.375)]


def test_repeated_patients(spark):
    same = [50.0, None, *[1.0] * (len(READING_COLUMNS) - 2)]
    rows = [(3, *same), (1, *same), (9, *same), (2, 50.0, 0.0, *same[2:]), (4, 51.0, *same[1:])]
    patients = spark.createDataFrame(rows, "patient_id long, " + ", ".join(f"{c} double" for c in READING_COLUMNS))
    got = cohorts.repeated_patients(patients.withColumn("created_at", F.current_timestamp()))
    assert {(r[0], r[1]) for r in got.collect()} == {(3, 1), (9, 1)}


def test_risk_model_beats_a_constant_guess_on_other_people(spark):
    staged = load_table(spark, os.path.join(data_root(), "sf0.01"), "exam_staged")
    scored = risk_model.disease_risk(staged).toPandas()
    assert len(scored) == staged.select("record_id").distinct().count() and scored["probability"].between(0, 1).all()
    held = scored[scored["held_out"] & scored["diseased"].notna()]
    truth = held["diseased"].astype(bool)
    ranks = held["probability"].rank()
    cases = truth.sum()
    area = (ranks[truth].sum() - cases * (cases + 1) / 2) / (cases * (len(held) - cases))
    assert len(held) > 500 and area > 0.6, area
