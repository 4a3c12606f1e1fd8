"""The feed parser against a plain-Python statement of the same rules, on generated lines.

The lines are made up for the test: numbers, missing markers, words, broken
numbers, stray white space and wrong field counts, as clinics' files contain.
"""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardiolens.functions.parsing import parse_feed
from cardiolens.plans import ingest
from cardiolens.schema import READING_COLUMNS
from tests.fixture import feed_of

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


def python_parse(line: str):
    """(readings or None, malformed) by the documented rules."""
    fields = [f.strip(" \t\r\n\f\v") for f in line.split(",")]
    if len(fields) != 14:
        return None, True
    values = []
    for f in fields:
        if f in ("", "?", "NA"):
            values.append(None)
        elif NUMBER.fullmatch(f):
            values.append(float(f))
        else:
            return None, True
    return values, False


INTEGER_FIELDS = [i for i, c in enumerate(READING_COLUMNS) if c not in ("gender", "fasting_blood_sugar", "exercise_induced_angina", "oldpeak", "target")]


def half_up(value: float, places: int) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def python_reason(values, malformed):
    if malformed:
        return "malformed"
    if any(v is None for v in values):
        return "incomplete"
    if values[1] not in (0.0, 1.0):
        return "invalid_gender"
    if abs(half_up(values[9], 1)) >= 100 or any(abs(half_up(values[i], 0)) > 2**31 - 1 for i in INTEGER_FIELDS):
        return "out_of_range"
    return None


numbers = st.one_of(
    st.integers(min_value=-300, max_value=700).map(str),
    st.integers(min_value=2**31 - 3, max_value=2**31 + 3).map(str),
    st.decimals(min_value=-150, max_value=300, places=1, allow_nan=False).map(str),
    st.sampled_from(["0", "1", "1.0", "0.0", "2", "99.9", "100.0", "63.0", "+5", "-0.5", "007"]),
)
fields = st.one_of(
    numbers,
    st.sampled_from(["", "?", "NA", "sixty", "n/a", "6 3", "1.2.3", ".5", "5.", "1e3", "NaN", "nan", "-", "+"]),
)
padded = st.tuples(st.sampled_from(["", " ", "  ", "\t"]), fields, st.sampled_from(["", " ", "\t "])).map(
    lambda t: "".join(t)
)
lines = st.one_of(
    st.lists(padded, min_size=14, max_size=14).map(",".join),
    st.lists(padded, min_size=12, max_size=16).map(",".join),
    st.sampled_from(["", "Age,Sex,PainCode", "ERROR device export interrupted; see technician log"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(lines, min_size=10, max_size=40))
def test_parser_matches_rules(spark, batch):
    got = parse_feed(feed_of(spark, batch)).orderBy("line_id").collect()
    for line, row in zip(batch, got):
        values, malformed = python_parse(line)
        assert row["malformed"] == malformed, line
        parsed = [row[c] for c in READING_COLUMNS]
        assert parsed == (values if values is not None else [None] * 14), line


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.large_base_example, HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.lists(numbers, min_size=14, max_size=14).map(",".join), min_size=10, max_size=40))
def test_reasons_match_rules(spark, batch):
    assessed = ingest.assess_feed(feed_of(spark, batch)).orderBy("line_id").collect()
    for line, row in zip(batch, assessed):
        values, malformed = python_parse(line)
        assert row["reason"] == python_reason(values, malformed), line
