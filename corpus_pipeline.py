"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.config import run_dir
from cardiolens.llm.decontamination import benchmark_matches
from cardiolens.llm.exact_dedup import exact_groups
from cardiolens.llm.frames import ROW_KEY, kept_rows, with_row_key
from cardiolens.llm.jaccard_join import similar_documents
from cardiolens.llm.packing import pack, token_pieces
from cardiolens.llm.toxicity import score_documents
from cardiolens.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon model, trained on the folder's labels, doesn't call toxic."""
    return score_documents(docs, load_table(spark, sf_dir, "labels")).where("predicted = 0").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the smallest id."""
    keyed = with_row_key(docs)
    return kept_rows(keyed, exact_groups(keyed.select("doc_id", "text", ROW_KEY))).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by overlapping shingles, that with the smallest id; texts without words all stay."""
    keyed = with_row_key(docs)
    linked = similar_documents(keyed.select("doc_id", "text", ROW_KEY))
    first = F.col("n_shingles").eqNullSafe(0) | F.col("doc_id").eqNullSafe(F.col("component_id"))
    return kept_rows(keyed, linked.withColumn("kept", first)).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    keyed = with_row_key(docs)
    matches = benchmark_matches(keyed, load_table(spark, sf_dir, "benchmark"), id_col=ROW_KEY)
    return kept_rows(keyed, matches.select(ROW_KEY, F.lit(False).alias("kept"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences: token ids of each piece of each document, and the place where they lie."""
    return pack(token_pieces(docs.select("doc_id", "text"), with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared folder and read by the next."""
    docs, folder = load_table(spark, sf_dir, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
