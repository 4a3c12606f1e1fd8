"""Parsing the headerless clinic feed.

A line holds 14 comma-separated fields.  Fields are trimmed of white space;
an empty field, ``?`` or ``NA`` is missing; any other field must be a plain
decimal number (optional sign, digits, optional fraction), else the whole line
is malformed, as is a line without exactly 14 fields.  Splitting the text and
casting each field keeps this check dependable, where the CSV reader's corrupt
record column misses bad lines once columns are pruned.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.schema import READING_COLUMNS

# Markers a clinic writes for a missing value.
MISSING_MARKERS = ("", "?", "NA")
# A plain decimal number: optional sign, digits, optional fraction.
NUMBER_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
# One field: a number, a missing marker, or nothing.
FIELD_PATTERN = "(?:" + "|".join([NUMBER_PATTERN, *[re.escape(m) for m in MISSING_MARKERS if m]]) + ")?"
# A well-formed line: exactly 14 fields separated by commas, white space allowed around each.
# Possessive quantifiers keep matching linear even on long lines of text.
LINE_PATTERN = rf"^\s*+{FIELD_PATTERN}(?:\s*+,\s*+{FIELD_PATTERN}){{{len(READING_COLUMNS) - 1}}}\s*+$"
SEPARATOR_PATTERN = r"\s*,\s*"
WHITESPACE = " \t\n\u000b\f\r"


def parse_readings(line: Column | str) -> tuple[Column, Column]:
    """(readings, malformed) for a feed line.

    One regular expression decides whether the line is well formed; a
    well-formed line is split once and the array cast to doubles (a missing
    marker casts to null).  For a malformed line the readings array is null.
    Everything stays inside generated code.
    """
    text = F.col(line) if isinstance(line, str) else line
    malformed = ~text.rlike(LINE_PATTERN)
    fields = F.split(F.btrim(text, F.lit(WHITESPACE)), SEPARATOR_PATTERN, -1)
    readings = F.when(~malformed, fields.try_cast("array<double>"))
    return readings, malformed


def expand_readings(readings: str = "readings") -> list[Column]:
    """The 14 named reading columns of a readings array, in feed order."""
    return [F.col(readings)[i].alias(c) for i, c in enumerate(READING_COLUMNS)]


def parse_feed(feed: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The ``keep`` columns, the 14 readings as doubles in feed order, and ``malformed``.

    A malformed line has all readings null; a missing marker gives a null reading.
    """
    staged = with_parsed_readings(feed, line, keep)
    return staged.select(*keep, *expand_readings(), "malformed")


def with_parsed_readings(feed: DataFrame, line: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The ``keep`` columns plus ``readings`` and ``malformed``, each line parsed exactly once.

    The parse is produced by a one-element generator, so filters on anything
    derived from it (such as a refusal reason) are evaluated on its output
    instead of being rewritten into copies of the whole parse.
    """
    readings, malformed = parse_readings(line)
    parsed = F.array(F.struct(readings.alias("readings"), malformed.alias("malformed")))
    return feed.select(*keep, F.inline(parsed))
