"""Laws that hold for any patients table, checked on generated rows (made up, nulls included)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardiolens.functions import bands
from cardiolens.plans import dashboard, reports
from cardiolens.schema import PATIENTS_SCHEMA

def maybe(strategy):
    return st.one_of(st.none(), strategy)


patient = st.tuples(
    st.integers(min_value=20, max_value=90),
    st.sampled_from(["Male", "Female"]),
    maybe(st.integers(min_value=0, max_value=4)),
    maybe(st.integers(min_value=80, max_value=200)),
    maybe(st.sampled_from([0, 150, 199, 200, 239, 240, 241, 300])),
    maybe(st.booleans()),
    maybe(st.booleans()),
    st.integers(min_value=0, max_value=1),
)


def frame(spark, rows):
    data = []
    for i, (age, gender, cp, bp, chol, fbs, exang, target) in enumerate(rows):
        data.append(
            (i + 1, age, gender, cp, bp, chol, fbs, 1, 150, exang, None, 2, 0, 3, target, dt.datetime(2024, 1, 1))
        )
    return spark.createDataFrame(data, PATIENTS_SCHEMA)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(patient, min_size=1, max_size=60))
def test_group_laws(spark, rows):
    df = frame(spark, rows).cache()
    n = len(rows)
    assert reports.disease_distribution(df).agg(F.sum("patient_count")).first()[0] == n
    assert dashboard.prevalence_by_age_group(df).agg(F.sum("patient_count")).first()[0] == n
    assert dashboard.cholesterol_histogram(df).agg(F.sum("patient_count")).first()[0] == n
    assert dashboard.risk_tier_distribution(df).agg(F.sum("patient_count")).first()[0] == n
    story = dashboard.story_summary(df).groupBy("scene", "dimension").agg(F.sum("patient_count").alias("n"))
    assert {r["n"] for r in story.collect()} == {n}
    cohort = reports.high_risk_patients(df)
    tiers = {r[0] for r in cohort.select(bands.risk_level("cholesterol", "resting_bp")).collect()}
    assert tiers <= {"High Risk"}
    assert dashboard.kpi_summary(df).first()["high_risk_patients"] == cohort.count()
    shares = dashboard.gender_share(df).agg(F.sum("percentage")).first()[0]
    assert abs(shares - 100.0) <= 0.01 * 2
    df.unpersist()
