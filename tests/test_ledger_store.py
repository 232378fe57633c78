"""Ledger appends: batches continue ids, retries replace only their batch, also by an empty one."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from dockledger.plans.intake_jobs import incremental_intake, run_intake
from dockledger.sources.ledger_store import LedgerStore
from dockledger.sources.tables import IntakeTables


def test_two_time_ordered_batches_equal_one_run(spark, small_dir, scratch):
    t = IntakeTables.load(spark, small_dir)
    cut = t.submissions.agg(F.expr("percentile_approx(submitted_at, 0.5)")).first()[0]
    first = IntakeTables(t.submissions.where(F.col("submitted_at") < cut), t.fee_lines, t.customers, t.fees)
    second = IntakeTables(t.submissions.where(F.col("submitted_at") >= cut), t.fee_lines, t.customers, t.fees)
    store = LedgerStore(spark, f"{scratch}/ledger", earlier=t.ledger)
    run_intake(spark, first, store, f"{scratch}/out")
    run_intake(spark, second, store, f"{scratch}/out")
    assert store.batch_ids() == [store.earlier_max_batch_id() + 1, store.earlier_max_batch_id() + 2]

    single = LedgerStore(spark, f"{scratch}/single", earlier=t.ledger)
    run_intake(spark, t, single, f"{scratch}/out1")
    cols = ["submission_id", "line_no", "wo_number", "work_order_id", "fee_type", "quantity"]
    a, b = store.stored().select(cols), single.stored().select(cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0


def test_retry_replaces_only_its_batch(spark, small_dir, scratch):
    t = IntakeTables.load(spark, small_dir)
    store = LedgerStore(spark, f"{scratch}/ledger", earlier=t.ledger).init()
    r1 = run_intake(spark, t, store, f"{scratch}/out")
    n1 = store.scan().count()
    r2 = run_intake(spark, t, store, f"{scratch}/out", batch_id=r1.batch_id)
    assert r2.base == r1.base
    assert store.scan().count() == n1
    assert store.batch_ids() == [r1.batch_id]
    # Earlier rows are never touched.
    assert store.scan().where(F.col("batch_id") < r1.batch_id).count() == t.ledger.count()


def test_empty_batch_adds_no_rows(spark, small_dir, scratch):
    t = IntakeTables.load(spark, small_dir)
    store = LedgerStore(spark, f"{scratch}/ledger").init()
    empty = IntakeTables(t.submissions.limit(0), t.fee_lines.limit(0), t.customers, t.fees)
    run_intake(spark, empty, store, f"{scratch}/out")
    assert store.batch_ids() == [1]
    assert store.scan().count() == 0
    store.init()
    assert store.scan().count() == 0


def test_empty_rerun_replaces_the_earlier_rows(spark, small_dir, scratch):
    rows = IntakeTables.load(spark, small_dir).ledger.limit(5).drop("batch_id")
    store = LedgerStore(spark, f"{scratch}/ledger").init()
    store.append(rows, 1)
    store.append(rows, 2)
    store.append(rows.limit(0), 1)
    assert [r.batch_id for r in store.scan().select("batch_id").collect()] == [2] * 5


def test_restart_after_an_empty_month_gives_no_id_twice(spark, small_dir, scratch):
    t = IntakeTables.load(spark, small_dir)
    month = F.date_trunc("month", "submitted_at").cast("date")
    blank = F.when(month == F.lit("2024-02-01").cast("date"), "").otherwise(F.col("reference_number"))
    t.submissions = t.submissions.filter(month.between("2024-01-01", "2024-05-01")).withColumn("reference_number", blank)

    def ids(df):
        return sorted(map(tuple, df.select("submission_id", "line_no", "wo_number").collect()))

    whole = ids(incremental_intake(spark, t, LedgerStore(spark, f"{scratch}/one"), f"{scratch}/work-one"))
    store = LedgerStore(spark, f"{scratch}/two")
    incremental_intake(spark, t, store, f"{scratch}/work-two")
    # Stand in for a run that stopped: copy all batches but the empty second one and the last.
    stopped = LedgerStore(spark, f"{scratch}/three")
    for b in store.batch_ids():
        if b not in (2, max(store.batch_ids())):
            stopped.append(store.batch(b).drop("batch_id"), b)
    assert ids(incremental_intake(spark, t, stopped, f"{scratch}/work-three")) == whole


def made_up_rows(spark, numbers, note=""):
    """One made-up ledger row for each work order number."""
    return spark.range(1).selectExpr(f"explode(array({','.join(map(str, numbers))})) AS n").selectExpr(
        "timestamp_ntz'2024-01-02 03:04:05' AS submitted_at", "concat('WO-', n) AS work_order_id", "'R' AS reference_number", "'D' AS department",
        "'C' AS customer", "'SPD' AS carrier_type", "'F' AS fee_type", "1L AS quantity", f"'{note}' AS notes", "'' AS file_link",
        "CAST(n AS BIGINT) AS wo_number", "1 AS line_no", "CAST(NULL AS BIGINT) AS submission_id")


def content(store):
    return sorted((r.batch_id, r.wo_number, r.notes) for r in store.scan().collect())


def test_a_month_that_stops_midway_is_written_again_as_a_whole(spark, small_dir, scratch, monkeypatch):
    t = IntakeTables.load(spark, small_dir)
    cols = ["submission_id", "line_no", "wo_number", "work_order_id", "batch_month"]
    whole = sorted(map(tuple, incremental_intake(spark, t, LedgerStore(spark, f"{scratch}/one"), f"{scratch}/work-one").select(cols).collect()))
    store = LedgerStore(spark, f"{scratch}/two")
    change, calls = store.batches.change, []

    def stop(make):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt  # the rows are there, but their batch is not on the list yet
        change(make)

    monkeypatch.setattr(store.batches, "change", stop)
    with pytest.raises(KeyboardInterrupt):
        incremental_intake(spark, t, store, f"{scratch}/work-two")
    again = LedgerStore(spark, f"{scratch}/two")
    assert again.batch_ids() == [1, 2] and len(again.unused_folders()) == 1
    assert sorted(map(tuple, incremental_intake(spark, t, again, f"{scratch}/work-two").select(cols).collect())) == whole


def test_months_are_written_once_and_moved_into_the_ledger(spark, small_dir, scratch, monkeypatch):
    t = IntakeTables.load(spark, small_dir)
    whole = LedgerStore(spark, f"{scratch}/one", earlier=t.ledger)
    run_intake(spark, t, whole, f"{scratch}/out")
    store = LedgerStore(spark, f"{scratch}/two", earlier=t.ledger)
    monkeypatch.setattr(store, "append", lambda *args, **kw: pytest.fail("a month was written again"))
    incremental_intake(spark, t, store, f"{scratch}/work")
    a, b = store.stored().drop("batch_id"), whole.stored().drop("batch_id")
    assert len(store.batch_ids()) > 1 and a.count() == b.count() > 0 and a.exceptAll(b).count() == 0


def test_months_follow_numbers_that_another_job_stores_meanwhile(spark, small_dir, scratch, monkeypatch):
    t = IntakeTables.load(spark, small_dir)
    cols = ["submission_id", "line_no", "wo_number"]
    alone = incremental_intake(spark, t, LedgerStore(spark, f"{scratch}/one"), f"{scratch}/work-one").select(cols)
    store = LedgerStore(spark, f"{scratch}/two")
    append_files = store.append_files

    def late(path, batch_id, n, top, base, replace):
        append_files(path, batch_id, n, top, base, replace)
        if batch_id == 1:
            LedgerStore(spark, f"{scratch}/two").append(made_up_rows(spark, [base + 1_000_000]), 0)

    monkeypatch.setattr(store, "append_files", late)
    rows = incremental_intake(spark, t, store, f"{scratch}/work-two")
    later = rows.where("wo_number > 1000000").select("submission_id", "line_no", (F.col("wo_number") - 1_000_000).alias("n"))
    first = alone.join(store.batch(1).select("submission_id").distinct(), "submission_id")
    assert rows.count() == alone.count() and later.count() == alone.count() - first.count()
    assert later.agg(F.min("n")).first()[0] == 1


def test_compacted_batches_stay_replaceable(spark, small_dir, scratch):
    ledger = IntakeTables.load(spark, small_dir).ledger
    store = LedgerStore(spark, f"{scratch}/ledger")
    store.load(ledger)
    ids, base = store.batch_ids(), store.max_wo_number()
    assert base == ledger.agg(F.max("wo_number")).first()[0] and len(ids) == ledger.select("batch_id").distinct().count()
    for _ in range(2):
        store.compact()
        assert store.scan().exceptAll(ledger).count() == ledger.exceptAll(store.scan()).count() == 0
        assert len(store.scan().inputFiles()) < len(ids)
    assert store.batch_ids() == ids and store.max_wo_number() == base
    changed = ids[len(ids) // 2]
    store.append(made_up_rows(spark, [5, 6], "again"), changed)
    store.append(made_up_rows(spark, [base + 1], "new"), ids[-1] + 1)
    expected = sorted([(r.batch_id, r.wo_number, r.notes) for r in ledger.where(F.col("batch_id") != changed).collect()]
                      + [(changed, 5, "again"), (changed, 6, "again"), (ids[-1] + 1, base + 1, "new")], key=str)
    assert sorted(content_unordered(store), key=str) == expected
    store.compact()
    assert sorted(content_unordered(store), key=str) == expected
    assert store.batch(changed).count() == 2 and store.max_wo_number(before_batch=ids[-1] + 1) == base


def content_unordered(store):
    return [(r.batch_id, r.wo_number, r.notes) for r in store.scan().collect()]


def test_no_task_sorts_all_compacted_rows(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger").init()
    for batch in range(1, 9):
        store.append(made_up_rows(spark, [batch * 10 + n for n in range(5)]), batch)
    before = sorted(content_unordered(store))
    store.compact(file_rows=10)
    assert 1 < len(store.scan().inputFiles()) <= 4 and sorted(content_unordered(store)) == before


def test_compaction_keeps_what_other_jobs_write_meanwhile(spark, scratch, monkeypatch):
    store = LedgerStore(spark, f"{scratch}/ledger").init()
    for batch in (1, 2, 3):
        store.append(made_up_rows(spark, [batch], "old"), batch)
    other, change = LedgerStore(spark, f"{scratch}/ledger"), store.batches.change

    def late(make):
        other.append(made_up_rows(spark, [2, 20], "meanwhile"), 2)
        other.append(made_up_rows(spark, [21], "meanwhile"), 4)
        change(make)

    monkeypatch.setattr(store.batches, "change", late)
    store.compact()
    assert content(other) == [(1, 1, "old"), (2, 2, "meanwhile"), (2, 20, "meanwhile"), (3, 3, "old"), (4, 21, "meanwhile")]


def test_two_jobs_cannot_give_the_same_numbers(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger").init()
    store.append(made_up_rows(spark, [1]), 1, base=0)
    other = LedgerStore(spark, f"{scratch}/ledger")
    for batch, base in ((2, 0), (1, 0)):
        with pytest.raises(RuntimeError, match="another job"):
            other.append(made_up_rows(spark, [1], "twice"), batch, base, replace=False)
    assert content(store) == [(1, 1, "")]


def test_many_changes_are_read_from_a_few_files(spark, scratch):
    store = LedgerStore(spark, f"{scratch}/ledger")
    store.append(made_up_rows(spark, [7]), 7)
    seven = store.batches.read()[7]
    for i in range(120):
        store.batches.change(lambda known: {100 + i: seven._replace(top=i)})
    assert store.batch_ids() == [7, *range(100, 220)] and store.max_wo_number() == 119
    assert len(glob.glob(f"{scratch}/ledger/_batches/*.json")) == 121


def test_a_ledger_without_a_list_is_not_taken_for_an_empty_one(spark, scratch):
    made_up_rows(spark, [4, 5]).withColumn("batch_id", F.lit(3)).write.partitionBy("batch_id").parquet(f"{scratch}/old")
    with pytest.raises(RuntimeError, match="no list"):
        LedgerStore(spark, f"{scratch}/old").max_wo_number()
    store = LedgerStore(spark, f"{scratch}/new")
    store.load(spark.read.parquet(f"{scratch}/old"))
    assert content(store) == [(3, 4, ""), (3, 5, "")]
