"""From raw documents to a sharded training corpus.

Each stage works on all documents that the stage before it kept, and is stored before the next one
starts, so a lost executor costs a part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockledger.config import saved
from dockledger.llm.decontamination import drop_contaminated
from dockledger.llm.jobs import SHARDS, abusive_documents, trusted_documents
from dockledger.llm.mixing import draw_mix
from dockledger.llm.quality import keep_good
from dockledger.llm.sharding import assign_shards
from dockledger.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that surprise a model of the trusted ones, and abusive ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return keep_good(docs, trusted_documents(labels), abusive_documents(labels))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents until each source has its share of words; a document may come up to three times."""
    return draw_mix(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Name each document's shard in a further column."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("mix", mix_sources),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``, which also holds ``labels`` and ``benchmark``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
