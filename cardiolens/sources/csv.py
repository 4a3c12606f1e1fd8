"""CSV files: staged exam files and the dashboard's extracts.

Extracts are written with a header, flags as 0/1, nulls as empty fields and
embedded quotes doubled, and read back with a declared schema whose column
names must match the header.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.schema import READING_COLUMNS


def flags_as_ints(df: DataFrame) -> DataFrame:
    """Boolean columns as 1, 0 or null integers, the way the extracts carry flags."""
    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.BooleanType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_mode(replace: bool) -> str:
    """Spark save mode: replace existing output only when the caller asks for it."""
    return "overwrite" if replace else "errorifexists"


def write_csv(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """Write ``df`` as CSV with a header at ``path``; with ``replace`` earlier output there is replaced,
    otherwise an existing ``path`` is an error.

    Text keeps its outer spaces and is quoted when it holds a separator or a
    quote; nulls are empty fields (so an empty string also reads back as null).
    Each task writes its own part file; ``single_file`` funnels the rows
    through one task and is meant only for small pre-aggregated outputs.
    """
    out = flags_as_ints(df)
    if single_file:
        out = out.coalesce(1)
    out.write.csv(
        path,
        header=True,
        mode=write_mode(replace),
        escape='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a header CSV with a declared schema; a header that does not match the schema is an error."""
    return spark.read.csv(
        path,
        header=True,
        schema=schema,
        enforceSchema=False,
        escape='"',
        nullValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        mode="FAILFAST",
    )


def read_staged_csv(spark: SparkSession, *paths: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the first existing staged exam file among ``paths``; readings are selected by name.

    Without a schema all 14 readings are read as doubles (``63.0`` and ``63``
    alike); extra columns are ignored.
    """
    for path in paths:
        try:
            raw = spark.read.csv(path, header=True, inferSchema=False, nullValue="", mode="PERMISSIVE")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                continue
            raise
        if schema is not None:
            return raw.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
        return raw.select(*[F.col(c).try_cast("double").alias(c) for c in READING_COLUMNS])
    raise FileNotFoundError(f"none of the staged files exists: {', '.join(paths)}")


def extract_schema(kind: str) -> T.StructType:
    """The declared schema of a written extract: 'demographics', 'risk_factors', 'statistics' or 'master'.

    Flags are integers (1, 0 or null) in the files.
    """
    from cardiolens.plans import extracts
    from cardiolens.schema import PATIENTS_SCHEMA

    spark = SparkSession.getActiveSession()
    empty = spark.createDataFrame([], PATIENTS_SCHEMA)
    return flags_as_ints(extracts.extract_frames(empty)[kind]).schema


def read_extract(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A written extract as the dashboard's data source, with its declared schema and a header check."""
    return read_csv(spark, path, extract_schema(kind))
