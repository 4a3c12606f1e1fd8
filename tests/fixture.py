"""A small raw feed placed on the band and risk thresholds.

The rows are made up for the tests: sixteen feed lines, twelve of which load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

BOUNDARY_LINES = [
    "39.0,1.0,0.0,119.0,199.0,0.0,0.0,180.0,0.0,0.0,1.0,0.0,3.0,0",
    "40.0,0.0,1.0,120.0,200.0,0.0,1.0,172.0,0.0,0.5,1.0,0.0,3.0,0",
    "50.0,1.0,2.0,141.0,241.0,1.0,2.0,150.0,1.0,1.4,2.0,1.0,7.0,1",
    "51.0,1.0,3.0,141.0,241.0,0.0,0.0,140.0,1.0,2.3,2.0,2.0,7.0,2",
    "60.0,0.0,4.0,140.0,260.0,1.0,2.0,131.0,0.0,1.0,2.0,0.0,6.0,3",
    "61.0,0.0,4.0,160.0,240.0,0.0,0.0,125.0,1.0,3.1,3.0,3.0,7.0,4",
    "45.0,1.0,1.0,139.0,239.0,0.0,1.0,165.0,0.0,0.2,1.0,0.0,3.0,0",
    "58.0,1.0,2.0,110.0,0.0,0.0,0.0,155.0,0.0,0.0,1.0,0.0,3.0,0",
    "70.0,1.0,3.0,180.0,300.0,1.0,2.0,109.0,1.0,4.2,3.0,2.0,7.0,1",
    "29.0,0.0,0.0,121.0,180.0,0.0,0.0,195.0,0.0,0.0,1.0,0.0,3.0,0",
    "55.0,0.0,2.0,118.0,201.0,0.0,1.0,160.0,0.0,0.8,2.0,1.0,3.0,1",
    "70.0,0.0,3.0,150.0,280.0,0.0,0.0,120.0,0.0,1.6,2.0,0.0,3.0,0",
    "52.0,1.0,3.0,130.0,210.0,0.0,0.0,150.0,0.0,1.0,1.0,?,3.0,1",
    "53.0,0.0,2.0,128.0,216.0,0.0,2.0,115.0,0.0,0.0,1.0,0.0,?,0",
    "48.0,2.0,1.0,125.0,220.0,0.0,0.0,168.0,0.0,0.0,1.0,0.0,3.0,0",
    "66.0,1.0,3.0,135.0,250.0,0.0,0.0,130.0,1.0,100.0,2.0,1.0,7.0,1",
]

FEED_DDL = "line_id BIGINT, batch_file STRING, line_no INT, clinic_id BIGINT, received_at TIMESTAMP, line STRING"
RECEIVED = dt.datetime(2024, 1, 1, 8, 0, 0)
LOAD_TIME = dt.datetime(2024, 1, 2, 9, 0, 0)


def feed_of(spark: SparkSession, lines: list[str], batch_file: str = "inbox/c1/20240101/exams_1.csv") -> DataFrame:
    rows = [(i + 1, batch_file, i + 1, 1, RECEIVED, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_DDL)


def boundary_patients(spark: SparkSession) -> DataFrame:
    """The twelve accepted boundary lines as patients rows with ids 1-12."""
    from cardiolens.plans.ingest import FEED_ORDER, assess_feed, number_and_type
    from pyspark.sql import functions as F

    assessed = assess_feed(feed_of(spark, BOUNDARY_LINES))
    return number_and_type(assessed.where(F.col("reason").isNull()), FEED_ORDER, 0, LOAD_TIME)
