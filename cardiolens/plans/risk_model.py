"""Risk of heart disease from the readings of an exam, learnt from exams with a known outcome."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.bands import not_nan
from cardiolens.plans.scenarios import exams
from cardiolens.schema import READING_COLUMNS

FEATURES = tuple(c for c in READING_COLUMNS if c != "target")
HELD_OUT_ONE_IN = 5  # people whose exams are never trained on


def disease_risk(staged: DataFrame) -> DataFrame:
    """Every exam with its ``probability`` of heart disease, whether it is ``held_out`` from training, and the outcome if known.

    A person is wholly in the training part or wholly held out.  Only readings are features; a missing one counts as the mean,
    and that it is missing is a feature too.  Kinds of chest pain are told apart, not ordered.
    """
    known = F.when(F.col("target").isNotNull() & ~F.isnan("target"), (F.col("target") > 0).cast("double"))
    pain = F.when(F.col("chest_pain_type").isin(0.0, 1.0, 2.0, 3.0, 4.0), F.col("chest_pain_type")).otherwise(5.0)
    rows = exams(staged).select(
        "record_id",
        "person_id",
        (F.pmod(F.xxhash64("person_id"), F.lit(HELD_OUT_ONE_IN)) == 0).alias("held_out"),
        known.alias("diseased"),
        pain.alias("pain"),
        *[not_nan(c).cast("double").alias(c) for c in FEATURES],
        *[not_nan(c).isNull().cast("double").alias(f"no_{c}") for c in FEATURES],
    )
    filled = [f"{c}_filled" for c in FEATURES]
    steps = [
        Imputer(inputCols=list(FEATURES), outputCols=filled, strategy="mean"),
        OneHotEncoder(inputCol="pain", outputCol="pain_kind", handleInvalid="keep"),
        VectorAssembler(inputCols=[*filled, *[f"no_{c}" for c in FEATURES], "pain_kind"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="diseased", regParam=0.001, maxIter=50, probabilityCol="chances"),
    ]
    model = Pipeline(stages=steps).fit(rows.where("diseased is not null and not held_out"))
    chance = vector_to_array("chances")[1]
    return model.transform(rows).select(
        "record_id", "person_id", "held_out", chance.alias("probability"), (chance >= 0.5).alias("predicted"), (F.col("diseased") > 0).alias("diseased")
    )
