"""Schemas of the feed, the staged exam file and the patients table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 positional fields of a feed line, in feed order.
READING_COLUMNS = (
    "age",
    "gender",
    "chest_pain_type",
    "resting_bp",
    "cholesterol",
    "fasting_blood_sugar",
    "resting_ecg",
    "max_heart_rate",
    "exercise_induced_angina",
    "oldpeak",
    "slope",
    "num_major_vessels",
    "thal",
    "target",
)

# Readings stored as 32-bit integers in the patients table.
INTEGER_READINGS = (
    "age",
    "chest_pain_type",
    "resting_bp",
    "cholesterol",
    "resting_ecg",
    "max_heart_rate",
    "slope",
    "num_major_vessels",
    "thal",
)
# Readings stored as flags: true when non-zero.
FLAG_READINGS = ("fasting_blood_sugar", "exercise_induced_angina")

RAW_READINGS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType(), True) for c in READING_COLUMNS])

PATIENTS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.LongType(), False),
        T.StructField("age", T.IntegerType(), False),
        T.StructField("gender", T.StringType(), False),
        T.StructField("chest_pain_type", T.IntegerType(), True),
        T.StructField("resting_bp", T.IntegerType(), True),
        T.StructField("cholesterol", T.IntegerType(), True),
        T.StructField("fasting_blood_sugar", T.BooleanType(), True),
        T.StructField("resting_ecg", T.IntegerType(), True),
        T.StructField("max_heart_rate", T.IntegerType(), True),
        T.StructField("exercise_induced_angina", T.BooleanType(), True),
        T.StructField("oldpeak", T.DecimalType(3, 1), True),
        T.StructField("slope", T.IntegerType(), True),
        T.StructField("num_major_vessels", T.IntegerType(), True),
        T.StructField("thal", T.IntegerType(), True),
        T.StructField("target", T.IntegerType(), False),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)
PATIENT_COLUMNS = tuple(f.name for f in PATIENTS_SCHEMA.fields)
REQUIRED_PATIENT_COLUMNS = ("patient_id", "age", "gender", "target")

# Refusal reasons, in the order they are tested.
MALFORMED = "malformed"
INCOMPLETE = "incomplete"
INVALID_GENDER = "invalid_gender"
OUT_OF_RANGE = "out_of_range"
REASONS = (MALFORMED, INCOMPLETE, INVALID_GENDER, OUT_OF_RANGE)
