"""Derived labels for the dashboard.

Every band is a searched CASE whose last branch catches everything else, so a
null input gets the last label (null cholesterol is 'High', a null pain code
'Asymptomatic').  Pass ``keep_null=True`` to keep nulls instead.  Label
spelling matters: reports and dashboards match on these exact strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age groups of the reports and extracts, in their documented order.
AGE_GROUPS = ("Under 40", "40-50", "51-60", "Over 60")
# Risk tiers of the dashboard, lowest first.
RISK_LEVELS = ("Low Risk", "Medium Risk", "High Risk")
# Chest pain names for codes 0, 1 and 2; every other code is the fourth name.
CHEST_PAIN_NAMES = ("Typical Angina", "Atypical Angina", "Non-anginal Pain", "Asymptomatic")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finish(expr: Column, value: Column, keep_null: bool) -> Column:
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr) if keep_null else expr


def not_nan(c: Column | str) -> Column:
    """Null for NaN, so that comparisons with it are false (Spark orders NaN above all numbers)."""
    c = _col(c)
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def age_group(age: Column | str, keep_null: bool = False) -> Column:
    """Below 40 'Under 40'; 40 to 50 '40-50'; 51 to 60 '51-60'; else 'Over 60'."""
    a = _col(age)
    expr = (
        F.when(a < 40, AGE_GROUPS[0])
        .when(a.between(40, 50), AGE_GROUPS[1])
        .when(a.between(51, 60), AGE_GROUPS[2])
        .otherwise(AGE_GROUPS[3])
    )
    return _finish(expr, a, keep_null)


def age_decade(age: Column | str) -> Column:
    """Age rounded down to a multiple of 10, as BIGINT."""
    return (F.floor(_col(age) / 10) * 10).cast("bigint")


def age_category(age: Column | str, keep_null: bool = False) -> Column:
    """Below 40 'Young'; up to and including 60 'Middle-aged'; else 'Senior'."""
    a = _col(age)
    expr = F.when(a < 40, "Young").when(a <= 60, "Middle-aged").otherwise("Senior")
    return _finish(expr, a, keep_null)


def chest_pain_category(code: Column | str, base: int = 0, keep_null: bool = False) -> Column:
    """Code 0 'Typical Angina', 1 'Atypical Angina', 2 'Non-anginal Pain', else 'Asymptomatic'.

    ``base=1`` reads feeds that number the pain types from 1.
    """
    c = _col(code) - base if base else _col(code)
    expr = (
        F.when(c == 0, CHEST_PAIN_NAMES[0])
        .when(c == 1, CHEST_PAIN_NAMES[1])
        .when(c == 2, CHEST_PAIN_NAMES[2])
        .otherwise(CHEST_PAIN_NAMES[3])
    )
    return _finish(expr, _col(code), keep_null)


def cholesterol_category(chol: Column | str, keep_null: bool = False) -> Column:
    """Extract category on integer readings: below 200 'Normal', 200 to 239 'Borderline High', else 'High'."""
    c = _col(chol)
    expr = F.when(c < 200, "Normal").when(c.between(200, 239), "Borderline High").otherwise("High")
    return _finish(expr, c, keep_null)


def cholesterol_status(chol: Column | str, keep_null: bool = False) -> Column:
    """Dashboard status on the raw reading: below 200 'Normal', below 240 'Borderline High', else 'High'.

    Equals :func:`cholesterol_category` on integers but not on fractional readings
    such as 239.5.  NaN is 'High'.
    """
    c = not_nan(chol)
    expr = F.when(c < 200, "Normal").when(c < 240, "Borderline High").otherwise("High")
    return _finish(expr, c, keep_null)


def bp_category(bp: Column | str, keep_null: bool = False) -> Column:
    """Below 120 'Normal', 120 to 139 'Prehypertension', else 'Hypertension'."""
    b = _col(bp)
    expr = F.when(b < 120, "Normal").when(b.between(120, 139), "Prehypertension").otherwise("Hypertension")
    return _finish(expr, b, keep_null)


def risk_level(chol: Column | str, bp: Column | str) -> Column:
    """Risk tier from cholesterol and resting blood pressure.

    Cholesterol > 240 and BP > 140 'High Risk'; else cholesterol > 200 or BP > 120
    'Medium Risk'; else 'Low Risk'.  A comparison with null or NaN is false.
    """
    c, b = not_nan(chol), not_nan(bp)
    high = F.coalesce((c > 240) & (b > 140), F.lit(False))
    medium = F.coalesce(c > 200, F.lit(False)) | F.coalesce(b > 120, F.lit(False))
    return F.when(high, RISK_LEVELS[2]).when(medium, RISK_LEVELS[1]).otherwise(RISK_LEVELS[0])


def risk_rank(level: Column | str) -> Column:
    """0, 1, 2 for the Low, Medium and High tiers."""
    lv = _col(level)
    return F.when(lv == RISK_LEVELS[0], 0).when(lv == RISK_LEVELS[1], 1).when(lv == RISK_LEVELS[2], 2)


def bmi_category(bmi: Column | str, keep_null: bool = False) -> Column:
    """Below 18.5 'Underweight', below 25 'Normal', below 30 'Overweight', else 'Obese'."""
    b = not_nan(bmi)
    expr = (
        F.when(b < 18.5, "Underweight").when(b < 25, "Normal").when(b < 30, "Overweight").otherwise("Obese")
    )
    return _finish(expr, b, keep_null)


def value_bin(value: Column | str, width: int = 20) -> Column:
    """Lower edge of the fixed-width bin holding the value, as INT; null stays null."""
    return (F.floor(_col(value) / width) * width).cast("int")


def disease_label(flag: Column | str) -> Column:
    """'Yes' when the outcome flag is 1, else 'No'."""
    return F.when(_col(flag) == 1, "Yes").otherwise("No")


def yes_no(flag: Column | str) -> Column:
    """'Yes' or 'No' for a boolean; null stays null."""
    f = _col(flag)
    return F.when(f, "Yes").when(~f, "No")


def gender_label(code: Column | str) -> Column:
    """1 is 'Male', 0 is 'Female', anything else null."""
    c = _col(code)
    return F.when(c == 1, "Male").when(c == 0, "Female")


def is_high_risk(chol: Column | str, bp: Column | str, age: Column | str) -> Column:
    """The high-risk cohort: cholesterol > 240, BP > 140 and age > 50, all strict; null fails."""
    expr = (_col(chol) > 240) & (_col(bp) > 140) & (_col(age) > 50)
    return F.coalesce(expr, F.lit(False))
