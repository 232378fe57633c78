"""Skew-safe numbering and block scans agree with a brute-force global order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from dockledger.operators import ordering


def _skewed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # A third of the rows share one key value; ties are broken by the unique id.
        key = 5 if i % 3 == 0 else rnd.randint(0, 50)
        rows.append((key, i, rnd.randint(0, 10_000)))
    return spark.createDataFrame(rows, "k int, id bigint, v bigint"), rows


def test_positions_match_sorted_order(spark):
    df, rows = _skewed(spark)
    got = {r.id: r.position for r in ordering.ordered_positions(df, ["k", "id"]).collect()}
    expected = {r[1]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    assert got == expected


def test_grouped_positions_restart_per_group(spark):
    df, rows = _skewed(spark)
    got = {r.id: r.p for r in ordering.ordered_positions(df, ["id"], group_cols=["k"], pos_col="p").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == k), key=lambda r: r[1])):
            expected[r[1]] = i + 1
    assert got == expected


def test_prior_max_and_next_value_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_BLOCK", 37)
    monkeypatch.setattr(ordering, "MAX_BLOCKS", 1000)
    df, rows = _skewed(spark, n=800)
    pos = ordering.ordered_positions(df.select("id", "v"), ["id"], pos_col="pos")
    pm = {r.id: r.pm for r in ordering.prior_max(pos, "pos", "v", "pm").collect()}
    nx = {r.id: r.nx for r in ordering.next_value(pos, "pos", "id", "nx").collect()}
    ordered = sorted(rows, key=lambda r: r[1])
    best = None
    for i, r in enumerate(ordered):
        assert pm[r[1]] == best
        best = r[2] if best is None else max(best, r[2])
        assert nx[r[1]] == (ordered[i + 1][1] if i + 1 < len(ordered) else None)


def test_positions_do_not_depend_on_partitioning(spark):
    df, _ = _skewed(spark, n=500)
    a = ordering.ordered_positions(df, ["k", "id"], partitions=1).select("id", "position")
    b = ordering.ordered_positions(df.repartition(13), ["k", "id"], partitions=11).select("id", "position")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.agg(F.max("position")).first()[0] == 500


def test_line_numbers_of_an_order_spread_over_many_chunks(spark, monkeypatch):
    from pyspark.sql import Window

    from dockledger.operators import lines as L

    monkeypatch.setattr(ordering, "SEQ_CHUNK", 64)
    # One large order (id 1) across departments and many blocks, with negative and
    # missing entry positions, plus small orders beside it.
    big = spark.range(0, 5000).select(
        F.lit(1).cast("bigint").alias("submission_id"),
        (F.col("id") % 3 + 1).cast("int").alias("dept_rank"),
        F.when(F.col("id") % 997 == 0, F.lit(None)).otherwise(F.col("id") * 7 - 900).alias("add_seq"),
    )
    small = spark.createDataFrame([(2, 1, 5), (2, 3, 1), (2, 1, 2), (3, 2, 9)], "submission_id bigint, dept_rank int, add_seq bigint")
    valid = big.unionByName(small).withColumn("department", F.lit("d"))
    got = L.number_lines(valid)
    w = Window.partitionBy("submission_id").orderBy("dept_rank", F.col("add_seq").asc_nulls_first())
    # Rows with a null add_seq tie with each other, so compare the multiset of numbers per (order, key).
    expected = valid.withColumn("line_no", F.row_number().over(w).cast("int"))

    def keyed(df):
        return sorted(
            (r.submission_id, r.dept_rank, r.add_seq if r.add_seq is not None else -(10**18), r.line_no)
            for r in df.select("submission_id", "dept_rank", "add_seq", "line_no").collect()
        )

    assert keyed(got) == keyed(expected)
    assert got.where("submission_id = 1").agg(F.max("line_no")).first()[0] == 5000
