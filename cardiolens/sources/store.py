"""The patient store: a catalog database holding the patients table and its load side tables.

Spark's session catalog accepts ``NOT NULL`` on a Parquet table without
keeping it, so the required columns are recorded as a table property and
guaranteed by the loader, which refuses rows before they are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.schema import PATIENT_COLUMNS, PATIENTS_SCHEMA, REQUIRED_PATIENT_COLUMNS

REQUIRED_PROPERTY = "cardiolens.required_columns"

QUARANTINE_DDL = "line_id BIGINT, batch_file STRING, line_no INT, line STRING, reason STRING, load_id STRING"
LEDGER_DDL = "line_id BIGINT, outcome STRING, load_id STRING, patient_id BIGINT"
REPORTS_DDL = "load_id STRING, source STRING, measure STRING, line_count BIGINT, loaded_at TIMESTAMP"
STARTS_DDL = "load_id STRING, source STRING, started_at TIMESTAMP"


def patients_ddl() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in PATIENTS_SCHEMA.fields)


LEDGER_COLUMNS = ("line_id", "outcome", "load_id", "patient_id")


@dataclass(frozen=True)
class PatientStore:
    """Names of the store's tables inside ``database``; ``location`` places the database's files.

    The ledger holds one row per feed line ever loaded or refused and is
    anti-joined with every new load; it is bucketed by ``line_id`` so that join
    reads it bucket by bucket and only the incoming lines are shuffled.  The
    bucket count is ``ledger_buckets``, or the creating session's shuffle
    partitions when unset.
    """

    database: str
    location: str | None = None
    ledger_buckets: int | None = None

    @property
    def patients(self) -> str:
        return f"{self.database}.patients"

    @property
    def quarantine(self) -> str:
        return f"{self.database}.quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.database}.load_ledger"

    @property
    def reports(self) -> str:
        return f"{self.database}.load_reports"

    @property
    def starts(self) -> str:
        return f"{self.database}.load_starts"

    def plan(self, load_id: str) -> str:
        """The assessed lines of one load, kept until the load is complete."""
        return f"{self.database}.load_plan_{load_id}"

    def create(self, spark: SparkSession) -> None:
        """Create the database and tables when absent; existing tables and rows are left as they are."""
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")
        required = ",".join(REQUIRED_PATIENT_COLUMNS)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.patients} ({patients_ddl()}) USING parquet "
            f"TBLPROPERTIES ('{REQUIRED_PROPERTY}' = '{required}')"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.quarantine} ({QUARANTINE_DDL}) USING parquet")
        buckets = self.ledger_buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.ledger} ({LEDGER_DDL}) USING parquet "
            f"CLUSTERED BY (line_id) INTO {buckets} BUCKETS"
        )
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.reports} ({REPORTS_DDL}) USING parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.starts} ({STARTS_DDL}) USING parquet")

    def columns(self, spark: SparkSession) -> DataFrame:
        """position, column_name, data_type and required for each column of the patients table."""
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.patients}").collect()}
        required = set(props.get(REQUIRED_PROPERTY, "").split(","))
        rows = [
            (i + 1, f.name, f.dataType.simpleString(), f.name in required)
            for i, f in enumerate(spark.table(self.patients).schema.fields)
        ]
        return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING, required BOOLEAN")

    def refresh(self, spark: SparkSession) -> None:
        """Drop cached file listings, so rows appended through another session are seen."""
        for table in (self.patients, self.quarantine, self.ledger, self.reports, self.starts):
            spark.catalog.refreshTable(table)

    def ledger_bucket_count(self, spark: SparkSession) -> int:
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {self.ledger}").collect()
        return int(next(r["data_type"] for r in rows if r["col_name"] == "Num Buckets"))

    def max_patient_id(self, spark: SparkSession) -> int:
        spark.catalog.refreshTable(self.patients)
        value = spark.table(self.patients).agg(F.max("patient_id")).first()[0]
        return int(value) if value is not None else 0


def append_rows(df: DataFrame, table: str) -> None:
    """Append to a catalog table, matching columns by name."""
    df.write.mode("append").saveAsTable(table)


def record_start(spark: SparkSession, store: PatientStore, load_id: str, source: str) -> None:
    """Note that a load began; a start without a report marks a load to finish."""
    start = spark.createDataFrame([(load_id, source)], "load_id STRING, source STRING")
    append_rows(start.withColumn("started_at", F.current_timestamp()), store.starts)


def record_load(spark: SparkSession, store: PatientStore, load_id: str, source: str, counts: dict[str, int]) -> None:
    """Append one load's counts (read, refused per reason, loaded) to the store's report table."""
    rows = [(load_id, source, k, int(v)) for k, v in counts.items()]
    report = spark.createDataFrame(rows, "load_id STRING, source STRING, measure STRING, line_count BIGINT")
    append_rows(report.withColumn("loaded_at", F.current_timestamp()), store.reports)


def append_ledger(df: DataFrame, store: PatientStore) -> None:
    """Append ledger rows, each bucket's rows sent to one task so a load adds one file per bucket.

    The bucketed table takes rows by position, so columns are put in table order.
    """
    buckets = store.ledger_bucket_count(df.sparkSession)
    df.select(*LEDGER_COLUMNS).repartition(buckets, "line_id").write.insertInto(store.ledger)


def append_patients(df: DataFrame, store: PatientStore) -> None:
    append_rows(df.select(*PATIENT_COLUMNS), store.patients)
