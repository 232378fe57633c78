import os

from pyspark.sql import functions as F

import corpus_pipeline
from dockledger.llm.decontamination import find_contamination
from dockledger.llm.simhash import find_near_duplicates


def test_each_stage_takes_effect(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    after = {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, odd_dir).checkpoint()
        assert docs.columns == columns + ["shard"] * (name == "shards")
        after[name] = docs
    ids = {name: {r[0] for r in d.select("doc_id").collect()} for name, d in after.items()}
    assert ids["shards"] == ids["mix"] < ids["benchmarks"] < ids["near_duplicates"] < ids["quality"]
    groups = find_near_duplicates(after["near_duplicates"])
    assert groups.filter("doc_id != component_id").count() == 0
    assert find_contamination(after["benchmarks"], spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))).filter("contaminated").count() == 0


def test_stages_accept_empty_tables_and_null_columns(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    blank = docs.limit(3).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), small_dir).count() == 0
        stage(spark, blank, small_dir).collect()
