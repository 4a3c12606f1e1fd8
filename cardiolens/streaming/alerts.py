"""Alerts for clinicians as exams arrive: one when a person's current readings enter the High Risk tier."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cardiolens.functions import bands
from cardiolens.streaming.refresh import STAGED_SCHEMA, run_available

# What is remembered of each person of a group: time of the latest exam, the ids of the exams at that time, and whether the last of them was high-risk.
STATE = "person_ids array<long>, latest array<long>, record_ids array<array<long>>, high array<boolean>"
GROUPS = 1000
ARRIVAL = ["received", "record_id"]
ALERT_COLUMNS = ("record_id", "person_id", "observed_at", "received_at", "cholesterol", "resting_bp")


def entering_high_risk(key: tuple[Any, ...], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The exams of a group of people that raise an alert, given their exams so far.

    An exam older than the person's latest one is outdated and changes nothing.  A copy of an exam is either outdated or has one of
    the ids kept with the latest time, so nothing else has to be remembered to count each exam once.
    """
    people = {person: known for person, *known in zip(*state.get, strict=True)} if state.exists else {}
    exams = pd.concat(parts, ignore_index=True).sort_values(ARRIVAL, kind="stable")
    alerts = []
    columns = (exams[c].tolist() for c in ("person_id", "record_id", "observed", "high"))
    for row, person, record, observed, risky in zip(exams.index, *columns, strict=True):
        latest, seen, high = people.get(person, (None, (), False))
        if latest is not None and (observed < latest or (observed == latest and record in seen)):
            continue
        if risky and not high:
            alerts.append(row)
        people[person] = (observed, [*seen, record] if observed == latest else [record], risky)
    state.update((list(people), *(list(known) for known in zip(*people.values(), strict=True))))
    if alerts:
        yield exams.loc[alerts]


def raise_high_risk_alerts(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, groups: int = GROUPS, files_per_trigger: int | None = None
) -> None:
    """Append an alert to the table at ``target`` for every person who entered the High Risk tier by newly arrived exams.

    Exams count in order of arrival (``received_at``, then ``record_id``), so the alerts don't depend on how many files a trigger
    takes.  People are dealt into ``groups`` by a hash, and each group has its own state, which is read and replaced when one of its people is examined.  Some
    hundred people a group are a good size; the number can't change later, as the checkpoint holds the groups.  A task holds a group's exams of one
    trigger, which ``files_per_trigger`` bounds when a long history is read for the first time.  Exams without a person, an id or a time are left out.
    """
    options = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    exams = spark.readStream.schema(STAGED_SCHEMA).options(recursiveFileLookup=True, **options).parquet(source_dir)
    high = bands.risk_level("cholesterol", "resting_bp") == bands.RISK_LEVELS[2]
    told = exams.dropna(subset=["record_id", "person_id", "observed_at"]).select(
        "record_id",
        "person_id",
        F.unix_micros("observed_at").alias("observed"),
        F.unix_micros("received_at").alias("received"),
        "cholesterol",
        "resting_bp",
        high.alias("high"),
        F.pmod(F.xxhash64("person_id"), F.lit(groups)).alias("people"),
    )
    alerts = told.groupBy("people").applyInPandasWithState(
        entering_high_risk, told.schema, STATE, "append", GroupStateTimeout.NoTimeout
    )
    times = {"observed_at": F.timestamp_micros("observed"), "received_at": F.timestamp_micros("received")}
    rows = alerts.withColumns(times).select(*ALERT_COLUMNS)
    run_available(rows.writeStream.format("parquet").outputMode("append").option("path", target).option("checkpointLocation", checkpoint))


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised so far."""
    return spark.read.schema(STAGED_SCHEMA).parquet(target).select(*ALERT_COLUMNS)
