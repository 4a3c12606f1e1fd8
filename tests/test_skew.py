"""Operators stay exact when one key holds a large share of the rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from cardiolens.plans import scenarios

STAGED_DDL = (
    "record_id BIGINT, person_id BIGINT, clinic_id BIGINT, observed_at TIMESTAMP, received_at TIMESTAMP, "
    "age DOUBLE, gender DOUBLE, chest_pain_type DOUBLE, resting_bp DOUBLE, cholesterol DOUBLE, "
    "fasting_blood_sugar DOUBLE, resting_ecg DOUBLE, max_heart_rate DOUBLE, exercise_induced_angina DOUBLE, "
    "oldpeak DOUBLE, slope DOUBLE, num_major_vessels DOUBLE, thal DOUBLE, target DOUBLE, bmi DOUBLE, smoker BOOLEAN"
)


def made_up_exams(spark, n=3000):
    """Exams made up for the test: person 7 has a third of them; some readings are null or NaN; some rows repeat."""
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        person = 7 if i % 3 == 0 else 100 + i % 200
        chol = None if i % 17 == 0 else (float("nan") if i % 19 == 0 else 150.0 + (i * 37) % 160)
        bp = None if i % 23 == 0 else 100.0 + (i * 11) % 70
        when = base + dt.timedelta(hours=(i * 7919) % 20000)
        rows.append(
            (i, person, 1, when, when, 50.0, 1.0, 0.0, bp, chol, 0.0, 0.0, 150.0, 0.0, 1.0, 1.0, 0.0, 3.0, 1.0, 25.0, None)
        )
    rows += rows[:50]
    return spark.createDataFrame(rows, STAGED_DDL)


def tier(c, b):
    c = None if c is None or (isinstance(c, float) and math.isnan(c)) else c
    b = None if b is None or (isinstance(b, float) and math.isnan(b)) else b
    if c is not None and b is not None and c > 240 and b > 140:
        return "High Risk"
    if (c is not None and c > 200) or (b is not None and b > 120):
        return "Medium Risk"
    return "Low Risk"


def test_risk_progress_with_a_hot_person(spark):
    staged = made_up_exams(spark)
    got = {r["record_id"]: r for r in scenarios.risk_progress(staged).collect()}
    pdf = staged.toPandas().drop_duplicates("record_id").sort_values(["person_id", "observed_at", "record_id"])
    want = {}
    for _, g in pdf.groupby("person_id"):
        prev = None
        for _, row in g.iterrows():
            if prev is not None:
                want[row["record_id"]] = (prev["record_id"], tier(prev["cholesterol"], prev["resting_bp"]))
            prev = row
    assert set(got) == set(want)
    for rid, (prev_id, prev_tier) in want.items():
        assert got[rid]["prev_record_id"] == prev_id
        assert got[rid]["prev_risk_level"] == prev_tier


def test_summary_and_segments_with_a_hot_person(spark):
    staged = made_up_exams(spark)
    summary = {r["person_id"]: r for r in scenarios.personal_health_summary(staged, {"cholesterol": 200.0}).collect()}
    pdf = staged.toPandas().drop_duplicates("record_id")
    hot = pdf[pdf.person_id == 7].sort_values(["observed_at", "record_id"])
    assert summary[7]["exams"] == len(hot)
    assert summary[7]["last_record_id"] == hot.iloc[-1]["record_id"]
    assert summary[7]["first_risk_level"] == tier(hot.iloc[0]["cholesterol"], hot.iloc[0]["resting_bp"])
    monthly = scenarios.prevalence_over_time(staged).agg(F.sum("exams")).first()[0]
    assert monthly == pd.Series(pdf.record_id).nunique()
