"""Cleaning, validation and typing of parsed exam readings into patients rows.

The checks a database would enforce at insert time run here as predicates
first, so one bad value never fails a whole write: every refused row gets the
first reason that applies and is set aside, and the rest are typed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.bands import gender_label
from cardiolens.schema import (
    FLAG_READINGS,
    INCOMPLETE,
    INTEGER_READINGS,
    INVALID_GENDER,
    MALFORMED,
    OUT_OF_RANGE,
    PATIENT_COLUMNS,
    READING_COLUMNS,
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def is_complete(columns: Sequence[str] = READING_COLUMNS) -> Column:
    """All given readings are non-null and not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & _present(c)
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Rows whose readings are all present (null and NaN count as missing); other columns unchecked."""
    return df.where(is_complete(columns))


def valid_gender(gender: str = "gender") -> Column:
    return F.col(gender).isin(0.0, 1.0)


def oldpeak_out_of_range(oldpeak: str = "oldpeak") -> Column:
    """Oldpeak rounded half away from zero to one decimal reaches 100 in magnitude."""
    return F.abs(F.round(F.col(oldpeak), 1)) >= 100


def integer_out_of_range(columns: Sequence[str] = INTEGER_READINGS) -> Column:
    """Some integer reading rounds outside the 32-bit range."""
    cond = F.lit(False)
    for c in columns:
        r = F.round(F.col(c))
        cond = cond | (r < INT_MIN) | (r > INT_MAX)
    return cond


def refusal_reason(malformed: Column | None = None, check_integers: bool = True) -> Column:
    """The first reason that refuses the row, or null for an accepted row.

    Order: malformed, incomplete, invalid_gender, out_of_range.
    """
    out_of_range = oldpeak_out_of_range()
    if check_integers:
        out_of_range = out_of_range | integer_out_of_range()
    checks = [(~is_complete(), INCOMPLETE), (~valid_gender(), INVALID_GENDER), (out_of_range, OUT_OF_RANGE)]
    if malformed is not None:
        checks.insert(0, (malformed, MALFORMED))
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, name in checks[1:]:
        reason = reason.when(cond, F.lit(name))
    return reason


def feed_refusal_reason(readings: Column, malformed: Column) -> Column:
    """The first refusal reason of a parsed feed line, from its readings array (null when accepted).

    malformed; incomplete (a reading missing); invalid_gender (sex not 0 or 1);
    out_of_range (oldpeak rounded to one decimal at least 100 in magnitude, or an
    integer reading rounding outside 32 bits).
    """
    index = {c: i for i, c in enumerate(READING_COLUMNS)}
    integers = F.array(*[readings[index[c]] for c in INTEGER_READINGS])
    out_of_range = (F.abs(F.round(readings[index["oldpeak"]], 1)) >= 100) | F.exists(
        integers, lambda x: (F.round(x) < INT_MIN) | (F.round(x) > INT_MAX)
    )
    return (
        F.when(malformed, F.lit(MALFORMED))
        .when(F.exists(readings, lambda x: x.isNull()), F.lit(INCOMPLETE))
        .when(~readings[index["gender"]].isin(0.0, 1.0), F.lit(INVALID_GENDER))
        .when(out_of_range, F.lit(OUT_OF_RANGE))
    )


def binarize_target(target: Column | str = "target") -> Column:
    """1 for any severity above zero, else 0."""
    t = F.col(target) if isinstance(target, str) else target
    return F.when(t > 0, 1).otherwise(0)


def rounded_int(c: str) -> Column:
    """Half away from zero to an integer, as INT (null when outside 32 bits)."""
    return F.round(F.col(c)).try_cast("int")


def conform_types(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Accepted readings typed as the patients table stores them.

    Integers rounded half away from zero (62.5 -> 63), oldpeak to one decimal,
    flags true when non-zero, gender 1 'Male' and 0 'Female', target 1 when above 0.
    """
    typed = []
    for c in READING_COLUMNS:
        if c in INTEGER_READINGS:
            typed.append(rounded_int(c).alias(c))
        elif c in FLAG_READINGS:
            typed.append((F.col(c) != 0).alias(c))
        elif c == "gender":
            typed.append(gender_label(c).alias(c))
        elif c == "oldpeak":
            typed.append(F.round(F.col(c), 1).cast("decimal(3,1)").alias(c))
        elif c == "target":
            typed.append(binarize_target(c).alias(c))
    return df.select(*keep, *typed)


def stamp_created_at(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Add the load time: one value shared by every row of the load."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumn("created_at", stamp)


def split_rejects(df: DataFrame, malformed: str | None = None, check_integers: bool = True) -> DataFrame:
    """``df`` with a ``reason`` column: null for accepted rows, else the first refusal reason."""
    flag = F.col(malformed) if malformed else None
    return df.withColumn("reason", refusal_reason(flag, check_integers))


def accepted_and_refused(df: DataFrame, malformed: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, refused rows with ``reason``): the rows a table would take, and the rest set aside.

    Both come from one ``reason`` column, so every row lands in exactly one of them.
    """
    with_reason = split_rejects(df, malformed)
    accepted = with_reason.where(F.col("reason").isNull()).drop("reason")
    return accepted, with_reason.where(F.col("reason").isNotNull())


def to_patients(accepted: DataFrame, at: datetime | None = None) -> DataFrame:
    """Typed, stamped patients rows in table column order (``patient_id`` must be present)."""
    typed = conform_types(accepted, keep=("patient_id",))
    return stamp_created_at(typed, at).select(*PATIENT_COLUMNS)
