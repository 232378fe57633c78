"""Corpus jobs over stored tables: each takes (spark, data_dir) and returns one row per document, page or match.

Texts and lists are reported as digests, so that results of two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.llm.decontamination import find_contamination
from dockledger.llm.exact_copies import find_exact_copies
from dockledger.llm.fill_middle import move_middles, original_text
from dockledger.llm.html_text import extract_text
from dockledger.llm.mixing import plan_mix
from dockledger.llm.quality import score_quality
from dockledger.llm.sharding import assign_shards
from dockledger.llm.simhash import find_near_duplicates
from dockledger.llm.substrings import remove_repeats
from dockledger.llm.token_counts import count_tokens
from dockledger.llm.vector_search import nearest_vectors

SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix to the sources' target weights takes."""
    return plan_mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and of which items."""
    found = find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "near_items")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    found = find_near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of the rest."""
    left = remove_repeats(_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of each document."""
    return count_tokens(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document."""
    return assign_shards(_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS).select("doc_id", "shard")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal texts, and which one of them stays."""
    return find_exact_copies(_table(spark, data_dir, "documents"))


def moved_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is rearranged for learning to fill gaps, with digests of the result and of the text restored from it."""
    moved = move_middles(_table(spark, data_dir, "documents"))
    restored = original_text(F.col("rearranged"), F.col("form"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("rearranged", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The documents that labels call good and free of abuse."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id")


def abusive_documents(labels: DataFrame) -> DataFrame:
    """The documents that labels call abusive."""
    return labels.filter("toxic = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How surprising each document is to a model of trusted text, how abusive it is, and whether it is accepted."""
    labels = _table(spark, data_dir, "labels")
    return score_quality(_table(spark, data_dir, "documents"), trusted_documents(labels), abusive_documents(labels))
