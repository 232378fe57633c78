"""Gapless positions and running scans over a global order, without a one-task sort.

A global ``row_number()`` sends every row to one task.  Here rows are range
partitioned on the sort key (Spark samples the bounds, so a hot value cannot
swamp a partition when the key is unique), numbered inside each partition, and
shifted by the running count of the partitions before them.  Only the
per-partition counts, one row per partition, meet in one place.

Running aggregates that look back over the whole order (prior maximum, next
present value) are done in fixed-size blocks of that dense position: a window
inside each block plus a small table of per-block summaries, whose row count
is bounded by ``MAX_BLOCKS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockledger.config import reliable_checkpoint

MAX_BLOCKS = 20_000
MIN_BLOCK = 1 << 16


def ordered_positions(df: DataFrame, order_cols: list, group_cols: list[str] | None = None,
                      pos_col: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``pos_col``: 1, 2, ... in the order of ``order_cols`` (within ``group_cols`` if given).

    ``group_cols + order_cols`` must identify rows (ties get an arbitrary but
    consistent order).  The numbered rows are checkpointed so that a retried task
    can never renumber them.
    """
    group_cols = list(group_cols or [])
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols] + [c if isinstance(c, Column) else F.col(c) for c in order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    ranged = reliable_checkpoint(ranged)
    counts = ranged.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", *group_cols, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    if not group_cols:
        # One row per partition: bounded by the partition count.
        offsets = F.broadcast(offsets)
        joined = ranged.join(offsets, "_part")
    else:
        o = offsets.select([F.col(c).alias(f"_o_{c}") for c in offsets.columns])
        cond = ranged["_part"] == o["_o__part"]
        for c in group_cols:
            cond = cond & ranged[c].eqNullSafe(o[f"_o_{c}"])
        joined = ranged.join(o, cond).withColumnRenamed("_o__first", "_first").withColumnRenamed("_o__offset", "_offset")
        joined = joined.drop(*[f"_o_{c}" for c in ["_part"] + group_cols])
    return joined.withColumn(pos_col, F.col("_offset") + F.col("_local") - F.col("_first") + 1).drop(
        "_part", "_local", "_first", "_offset"
    )


def block_size(total_rows: int) -> int:
    """Block length so that at most ``MAX_BLOCKS`` blocks cover ``total_rows`` rows."""
    return max(MIN_BLOCK, -(-total_rows // MAX_BLOCKS))


def prior_max(df: DataFrame, pos_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows with a smaller ``pos_col`` (null if none).

    ``pos_col`` is a dense 1-based position from :func:`ordered_positions`.
    """
    total = df.agg(F.max(pos_col)).first()[0] or 0
    bs = block_size(total)
    blk = ((F.col(pos_col) - 1) / F.lit(bs)).cast("bigint")
    with_blk = df.withColumn("_blk", blk)
    w_local = Window.partitionBy("_blk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, -1)
    local = with_blk.withColumn("_local_max", F.max(value_col).over(w_local))
    summary = with_blk.groupBy("_blk").agg(F.max(value_col).alias("_blk_max"))
    w_carry = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = F.broadcast(summary.select("_blk", F.max("_blk_max").over(w_carry).alias("_carry")))
    return (
        local.join(carry, "_blk", "left")
        .withColumn(out, F.greatest("_local_max", "_carry"))
        .drop("_blk", "_local_max", "_carry")
    )


def next_value(df: DataFrame, pos_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out``: ``value_col`` of the row at the next position (null for the last)."""
    total = df.agg(F.max(pos_col)).first()[0] or 0
    bs = block_size(total)
    with_blk = df.withColumn("_blk", ((F.col(pos_col) - 1) / F.lit(bs)).cast("bigint"))
    w_local = Window.partitionBy("_blk").orderBy(pos_col)
    local = with_blk.withColumn("_local_next", F.lead(value_col).over(w_local))
    summary = with_blk.groupBy("_blk").agg(F.min(F.struct(pos_col, value_col)).alias("_first"))
    w_next = Window.orderBy("_blk")
    nxt = F.broadcast(summary.select("_blk", F.lead(F.col("_first")[value_col]).over(w_next).alias("_blk_next")))
    return (
        local.join(nxt, "_blk", "left")
        .withColumn(out, F.coalesce("_local_next", "_blk_next"))
        .drop("_blk", "_local_next", "_blk_next")
    )


def keyed_last(df: DataFrame, keys: list[str], order: str, chunk: str, cols: dict[str, str]) -> DataFrame:
    """For each row, the last non-null value of each column up to and including it, per key.

    ``cols`` maps output name to input column.  Rows are ordered by ``order``
    within ``keys``; ``chunk`` is a coarse, order-preserving slice of ``order``
    that bounds each window task, so a key holding a large share of the rows is
    spread over many tasks.  Values from earlier chunks come from a per-chunk
    summary table carried forward.
    """
    w = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.select("*", *[F.last(src, ignorenulls=True).over(w).alias(f"_l_{out}") for out, src in cols.items()])
    summary = df.groupBy(*keys, chunk).agg(
        *[
            F.max(F.when(F.col(src).isNotNull(), F.struct(F.col(order).alias("o"), F.col(src).alias("v")))).alias(
                f"_s_{out}"
            )
            for out, src in cols.items()
        ]
    )
    w2 = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, chunk, *[F.last(F.col(f"_s_{out}")["v"], ignorenulls=True).over(w2).alias(f"_c_{out}") for out in cols]
    )
    out = local.join(carry, [*keys, chunk], "left")
    for name in cols:
        out = out.withColumn(name, F.coalesce(f"_l_{name}", f"_c_{name}")).drop(f"_l_{name}", f"_c_{name}")
    return out


def keyed_count_before(df: DataFrame, keys: list[str], order: str, chunk: str, flag: str, out: str) -> DataFrame:
    """For each row, how many earlier rows of its key have ``flag`` true (chunked as in :func:`keyed_last`)."""
    ind = F.when(F.col(flag), 1).otherwise(0)
    w = Window.partitionBy(*keys, chunk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_n", F.coalesce(F.sum(ind).over(w), F.lit(0)))
    summary = df.groupBy(*keys, chunk).agg(F.sum(ind).alias("_chunk_n"))
    w2 = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, chunk, F.coalesce(F.sum("_chunk_n").over(w2), F.lit(0)).alias("_carry_n"))
    return (
        local.join(carry, [*keys, chunk], "left")
        .withColumn(out, (F.col("_local_n") + F.coalesce("_carry_n", F.lit(0))).cast("bigint"))
        .drop("_local_n", "_carry_n")
    )


# Rows of one key are numbered in chunks of this many consecutive sequence values.
SEQ_CHUNK = 1 << 16
_BLK = "_blk"


def chunk_numbers(df: DataFrame, keys: list[str], rank_cols: list[str], seq_col: str, out: str):
    """(numbered, offsets, chunk_keys) for numbering rows 1, 2, ... per ``keys`` in (rank_cols, seq_col) order.

    A chunk is one value of ``keys + rank_cols`` and one block of ``SEQ_CHUNK``
    consecutive ``seq_col`` values.  ``numbered`` carries a chunk-local ``out``
    and is clustered by chunk, so a key holding a large share of the rows is
    spread over many window tasks.  ``offsets`` has one row per chunk with
    ``_carry``, the row count of the key's earlier chunks.  Rows with a null
    ``seq_col`` come first within their rank, as in an ascending window.
    """
    blk = F.coalesce(F.expr(f"`{seq_col}` div {SEQ_CHUNK}"), F.lit(-(1 << 62)).cast("bigint"))
    chunk_keys = [*keys, *rank_cols, _BLK]
    # Rows tied on seq_col are ordered by their other values, so a retried task numbers them alike.
    ties = [c for c, t in df.dtypes if c not in (*keys, *rank_cols, seq_col) and not t.startswith("map")]
    rows = df.withColumn(_BLK, blk)
    w = Window.partitionBy(*chunk_keys).orderBy(seq_col, *ties)
    numbered = rows.withColumn(out, F.row_number().over(w))
    counts = rows.groupBy(*chunk_keys).agg(F.count("*").cast("int").alias("_n"))  # summed up before the shuffle, unlike the numbers
    before = Window.partitionBy(*keys).orderBy(*rank_cols, _BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*chunk_keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    return numbered, offsets, chunk_keys


def apply_chunk_offsets(numbered: DataFrame, offsets: DataFrame, chunk_keys: list[str], out: str) -> DataFrame:
    """Rows of :func:`chunk_numbers` with their final ``out``; the per-chunk table moves, not the rows.

    ``offsets`` may carry extra columns (for example an order's header), which
    are attached to every row of the chunk by the same join.
    """
    return (
        numbered.join(offsets, chunk_keys)
        .withColumn(out, (F.col(out) + F.col("_carry")).cast("int"))
        .drop(_BLK, "_carry")
    )


def chunked_row_number(df: DataFrame, keys: list[str], rank_cols: list[str], seq_col: str, out: str) -> DataFrame:
    """Add ``out``: 1, 2, ... per ``keys`` in (rank_cols, seq_col) order, without one task per key."""
    numbered, offsets, chunk_keys = chunk_numbers(df, keys, rank_cols, seq_col, out)
    return apply_chunk_offsets(numbered, offsets, chunk_keys, out)
