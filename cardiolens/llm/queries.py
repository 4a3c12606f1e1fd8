"""Each training-data operator applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.decontamination import benchmark_matches
from cardiolens.llm.collocations import collocations
from cardiolens.llm.exact_dedup import exact_groups
from cardiolens.llm.frames import one_space
from cardiolens.llm.html_text import extract_main_text
from cardiolens.llm.jaccard_join import similar_documents
from cardiolens.llm.line_dedup import without_shared_lines
from cardiolens.llm.packing import pack, token_pieces
from cardiolens.llm.passage_dedup import repeated_passages
from cardiolens.llm.sharding import shard_by_bytes
from cardiolens.llm.simhash import simhash_groups
from cardiolens.llm.toxicity import score_documents
from cardiolens.sources.tables import load_table


def deduplicate_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays of each."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", F.sha2(one_space(F.col("text")).cast("binary"), 256))
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return shard_by_bytes(docs).select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of at most 1024."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return pack(token_pieces(docs)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, load_table(spark, data_dir, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by overlapping five-word shingles."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return similar_documents(docs).select("doc_id", "n_shingles", "component_id")


def find_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, whole or edited."""
    return benchmark_matches(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages to remove because another document has them too, and where each of them stays."""
    return repeated_passages(load_table(spark, data_dir, "documents"))


def remove_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line blocks that an earlier one has too."""
    return without_shared_lines(load_table(spark, data_dir, "documents").select("doc_id", "text"))


def link_close_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by SimHash fingerprints that differ in three bits or fewer."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return simhash_groups(docs).select("doc_id", "fingerprint", "component_id")


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than alone."""
    return collocations(load_table(spark, data_dir, "documents"))
