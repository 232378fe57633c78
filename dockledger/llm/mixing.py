"""Mixing sources to target weights.

The mix holds as many words as the corpus.  Each source has a target share of them.  Documents are
dealt to shards, and in each shard blocks of equal word counts are apportioned to the sources by
highest quotients (Sainte-Lague): a source that holds k blocks bids its share divided by 2k + 1.
A source's documents in a shard are then taken in a seeded order until its blocks are used up, and
from the start again if it has more blocks than words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.config import saved, small
from dockledger.llm.columns import word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 1  # larger blocks could not be filled by sources of a few words
SHARD_WORDS = 1_000_000
CELL_WORDS = 125_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source should give, from rows of (source, size).

    Returns source, source_no, source_size and target, one row per source.  Sources in code point
    order, null last, get ``weights`` in turn and share the total by them.  A target stops at
    ``max_repeats`` times the source's size, and the others share the excess by weight.

    All sources below their limit get the same words per unit of weight.  With the sources sorted
    by the level at which they reach their limit, that level is the largest of
    (total - limits before the row) / (weights from the row on).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = per_source.withColumn("source_no", F.row_number().over(by_name))
    weighted = numbered.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * max_repeats).alias("most"))
    level = ((F.sum("source_size").over(everything) - F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return weighted.withColumn("level", level).select(
        "source", "source_no", "source_size",
        F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def apportion(cells: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Integer numbers of blocks per shard and source by highest quotients.

    ``cells`` has shard, source_no and share (the words wanted).  A shard gives out its total share
    in blocks, rounded.  Dividing the shares by a slightly too large and a slightly too small price
    per block gives each source blocks it is sure of and blocks it may get; only the latter, about
    two per source, are ranked by their quotients.
    """
    shard = Window.partitionBy("shard")
    total = F.sum("share").over(shard)
    priced = (cells.withColumn("blocks", F.round(total / block_words))
              .withColumn("half", F.count("*").over(shard) / 2 + 1)
              .withColumn("sure", F.floor(F.col("share") / total * F.greatest(F.col("blocks") - F.col("half"), F.lit(0.0)) + 0.5))
              .withColumn("sure", F.when(F.col("blocks") > F.col("half"), F.col("sure")).otherwise(0))
              .withColumn("upper", F.floor(F.col("share") / total * (F.col("blocks") + F.col("half")) + 0.5))
              .withColumn("open", F.col("blocks") - F.sum("sure").over(shard)))
    bids = priced.filter("upper > sure").select("shard", "source_no", "open", "share", F.explode(F.sequence(F.col("sure") + 1, F.col("upper"))).alias("k"))
    best = Window.partitionBy("shard").orderBy((F.col("share") / (2 * F.col("k") - 1)).desc(), "source_no", "k")
    won = (bids.withColumn("place", F.row_number().over(best)).filter("place <= open")
           .groupBy("shard", "source_no").agg(F.count("*").alias("won")))
    return (priced.join(won, ["shard", "source_no"], "left")
            .select("shard", "source_no", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota")))


def plan_mix(documents: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1,
             block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, cell_words: int = CELL_WORDS) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document row: doc_id, source, size (words), source_size, target (of the
    source) and taken (words, repeats counted, at most ``max_repeats`` times the size).  The taken
    words of a source differ from its target by about half a block per shard at most.  Null and
    blank texts have size 0 and give nothing; a null source is a source of its own; an empty table
    gives an empty plan.  The same rows and seed give the same plan.

    A source fills as many cells (its part of a shard) as its size needs, so no source, however
    large, is ordered in one task.
    """
    sizes = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    sources = saved(source_targets(sizes, weights, max_repeats), "mix-targets")
    words = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    shards = max(1, -(-words // shard_words))
    cells_of_source = F.least(F.lit(shards), F.ceil(F.col("source_size") / cell_words))
    dealt = (sizes.withColumnRenamed("source", "own").join(small(sources), F.col("own").eqNullSafe(F.col("source"))).drop("own")
             .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
             .withColumn("shard", (F.xxhash64("source_no", F.lit(seed)) % shards + F.pmod("order", F.greatest(cells_of_source, F.lit(1)))) % shards))
    busy = dealt.filter("size > 0")
    cells = (busy.groupBy("shard", "source_no", "source_size", "target").agg(F.sum("size").alias("cell_size"))
             .withColumn("share", F.col("target") * F.col("cell_size") / F.col("source_size")))
    quotas = apportion(cells, block_words).join(cells.select("shard", "source_no", "cell_size"), ["shard", "source_no"])
    wanted = quotas.select("shard", "source_no", "cell_size", F.least(F.col("quota") * block_words, F.col("cell_size") * max_repeats).alias("wanted"))
    before = F.sum("size").over(Window.partitionBy("shard", "source_no").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("wanted") % F.col("cell_size") - before))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    taken = busy.join(wanted, ["shard", "source_no"]).select(
        *columns, (F.floor(F.col("wanted") / F.col("cell_size")) * F.col("size") + rest).cast("long").alias("taken"))
    return taken.union(dealt.filter("size = 0").select(*columns, F.lit(0).cast("long")))


def draw_mix(documents: DataFrame, **plan) -> DataFrame:
    """The mixed corpus, with the columns of ``documents``: a row for each time a document is taken.

    Documents are taken whole: the one at which a source's words in a shard run out is rounded up or down,
    whichever is nearer.  Rows that share a doc_id are taken alike.  See ``plan_mix`` for the parameters and
    for odd rows.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = plan_mix(documents, **plan).filter("taken > 0").groupBy("doc_id").agg(F.max(times).alias("times")).filter("times > 0")
    share = taken.select(F.struct(F.col("doc_id").alias("id"), "times").alias("mix_share"))
    rows = documents.select(F.struct(*documents.columns).alias("doc")).join(share, F.col("doc.doc_id").eqNullSafe(F.col("mix_share.id")))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("mix_share.times")))).select("doc.*")
