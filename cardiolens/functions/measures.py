"""Exact aggregate measures.

Means and percentages are computed from integer sums and counts and rounded
half away from zero exactly, with integer division on DECIMAL(38,0).  Dividing
in doubles first drifts (23 of 160 as a percent would give 14.37 instead of
14.38), and rounding an already rounded decimal mean rounds twice.  The result
is cast to double only at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` decimals, as DOUBLE.

    Both inputs are integers.  Null when the denominator is 0 or null.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    unit = 10**scale
    magnitude = F.call_function("div", F.lit(2 * unit) * F.abs(n) + d, F.lit(2) * d)
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(unit)))


def segment_summary(df: DataFrame, keys: Sequence[Column | str], measures: Sequence[Column]) -> DataFrame:
    """The measures per combination of keys (columns or derived labels); null keys form their own group."""
    return df.groupBy(*keys).agg(*measures)


def patient_count() -> Column:
    """Rows of the group."""
    return F.count(F.lit(1))


def disease_count(target: Column | str = "target") -> Column:
    """Rows whose outcome is 1."""
    return F.count_if(_col(target) == 1)


def exact_mean(value: Column | str, scale: int) -> Column:
    """Mean of the non-null integer values, rounded half away from zero; null when there are none."""
    v = _col(value)
    return rounded_ratio(F.sum(v), F.count(v), scale)


def percent(part: Column | str, whole: Column | str, scale: int) -> Column:
    """100 * part / whole, rounded half away from zero exactly."""
    return rounded_ratio(_col(part) * F.lit(100), _col(whole), scale)


def disease_rate_pct(target: Column | str = "target", scale: int = 2) -> Column:
    """Cases per 100 rows of the group, exact and rounded."""
    return percent(disease_count(target), patient_count(), scale)


def fraction(part: Column | str, whole: Column | str) -> Column:
    """Unrounded part / whole as DOUBLE, null when whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
