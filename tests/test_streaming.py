"""Streams equal the batch replay, across a restart from the checkpoint, without double counting."""

from __future__ import annotations

from pyspark.sql import functions as F

from dockledger.operators import drafts as D
from dockledger.schemas import DRAFT_EVENTS, LEDGER_WORKBOOKS
from dockledger.sources import workbooks as W
from dockledger.sources.ledger_store import LedgerStore
from dockledger.sources.tables import read_table
from dockledger.streaming import jobs as J


def _write_parts(df, folder, bounds, col):
    """Write rows of ``df`` in ``col`` ranges as separate files, in order (one micro-batch each)."""
    for i, (lo, hi) in enumerate(bounds):
        df.where((F.col(col) >= lo) & (F.col(col) < hi)).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def _run(spark, src, cu, fe, dc, store, out, ckpt):
    stream = spark.readStream.schema(DRAFT_EVENTS).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    J.start_draft_stream(spark, stream, cu, fe, dc, store, out, ckpt).awaitTermination()


def test_stream_equals_batch_across_restart(spark, small_dir, scratch):
    ev = read_table(spark, small_dir, "draft_events")
    cu, fe = read_table(spark, small_dir, "customer_catalog"), read_table(spark, small_dir, "fee_catalog")
    dc = D.lowest_customer(cu)
    lo, hi = ev.agg(F.min("event_seq"), F.max("event_seq")).first()
    step = (hi - lo) // 4 + 1
    bounds = [(lo + i * step, lo + (i + 1) * step) for i in range(4)]
    src, out, ckpt = f"{scratch}/events", f"{scratch}/out", f"{scratch}/ckpt"
    store = LedgerStore(spark, f"{scratch}/ledger")
    _write_parts(ev, src, bounds[:2], "event_seq")
    _run(spark, src, cu, fe, dc, store, out, ckpt)
    first_batches = store.batch_ids()
    _write_parts(ev, src + "_more", bounds[2:], "event_seq")
    # Move the later files into the watched folder as new arrivals.
    for i in range(2):
        spark.read.parquet(f"{src}_more/part{i:03d}").coalesce(1).write.parquet(f"{src}/part{i + 2:03d}")
    _run(spark, src, cu, fe, dc, store, out, ckpt)
    assert store.batch_ids()[: len(first_batches)] == first_batches

    r = D.replay(ev, cu, fe, dc)
    cols = ["submission_id", "line_no", "work_order_id", "wo_number", "customer", "fee_type", "quantity", "file_link"]
    got, exp = store.scan().select(cols), D.draft_ledger_rows(r).select(cols)
    assert got.count() == exp.count()
    assert got.exceptAll(exp).count() == 0
    state = J.open_drafts(spark, out)
    assert state.exceptAll(D.stream_state_from_replay(r).select(state.columns)).count() == 0
    counts = J.verdict_counts(spark, out)
    assert counts.exceptAll(D.verdict_counts_by_day_of_submits(r.outcomes).select(counts.columns)).count() == 0


def test_late_events_are_rejected(spark, small_dir, scratch):
    ev = read_table(spark, small_dir, "draft_events")
    cu, fe = read_table(spark, small_dir, "customer_catalog"), read_table(spark, small_dir, "fee_catalog")
    dc = D.lowest_customer(cu)
    mid = ev.agg(F.expr("percentile_approx(event_seq, 0.5)")).first()[0]
    src = f"{scratch}/events"
    ev.where(F.col("event_seq") >= mid).coalesce(1).write.parquet(f"{src}/part000")
    ev.where(F.col("event_seq") < mid).coalesce(1).write.parquet(f"{src}/part001")
    store = LedgerStore(spark, f"{scratch}/ledger")
    _run(spark, src, cu, fe, dc, store, f"{scratch}/out", f"{scratch}/ckpt")
    late = spark.read.parquet(f"{scratch}/out/late")
    # Sessions seen in the first file reject their earlier events that arrive second.
    seen = ev.where(F.col("event_seq") >= mid).select("session_id").distinct()
    expected = ev.where(F.col("event_seq") < mid).join(seen, "session_id", "left_semi").select("event_seq").distinct()
    assert late.select("event_seq").distinct().exceptAll(expected).count() == 0
    assert expected.exceptAll(late.select("event_seq").distinct()).count() == 0


def test_a_busy_session_equals_the_batch_replay(spark, scratch):
    # Made-up events of one session, stored in no order and partly twice, in two micro-batches.
    events = spark.range(1, 9001).selectExpr(
        "7L AS session_id", "id AS event_seq", "timestamp_ntz'2024-05-06 07:08:09' AS event_time",
        "CASE WHEN id % 1400 = 0 THEN 'submit' WHEN id IN (10, 3000, 7001) THEN 'set_header' WHEN id % 900 = 5 THEN 'set_notes' ELSE 'add_fee' END AS kind",
        "'CUS100' AS customer", "IF(id = 3000, ' ', concat('PO-', id)) AS reference_number", "'LTL' AS carrier_type", "concat('note ', id) AS notes",
        "'' AS file_name", "'Receiving' AS department", "IF(id % 50 = 0, 'No Such Fee', 'Wrap Pallet') AS fee_type", "id % 7 AS quantity")
    events = spark.createDataFrame(sorted(events.collect(), key=lambda r: r.event_seq * 7919 % 9001), DRAFT_EVENTS)
    customers = spark.createDataFrame([("CUS100",)], "customer string")
    fees = spark.createDataFrame([("Receiving", 1, "Wrap Pallet")], "department string, dept_rank int, fee_type string")
    _write_parts(events.union(events.where("event_seq % 3 = 0")), f"{scratch}/events", [(0, 5000), (5000, 9001)], "event_seq")
    store = LedgerStore(spark, f"{scratch}/ledger")
    _run(spark, f"{scratch}/events", customers, fees, "CUS100", store, f"{scratch}/out", f"{scratch}/ckpt")
    r = D.replay(events, customers, fees, "CUS100")
    cols = ["submission_id", "line_no", "wo_number", "reference_number", "notes", "fee_type", "quantity"]
    expected = sorted(map(tuple, D.draft_ledger_rows(r).select(cols).collect()))
    assert sorted(map(tuple, store.scan().select(cols).collect())) == expected and len(expected) > 5000
    assert J.open_drafts(spark, f"{scratch}/out").first().n_pending == r.pending.count() > 0


def test_workbook_stream_imports_each_file_once(spark, small_dir, scratch):
    wb = read_table(spark, small_dir, "ledger_workbooks")
    names = sorted(r.file_name for r in wb.select("file_name").collect())
    src = f"{scratch}/books"
    half = names[: len(names) // 2]
    wb.where(F.col("file_name").isin(half)).coalesce(1).write.parquet(f"{src}/part000")

    def run():
        stream = spark.readStream.schema(LEDGER_WORKBOOKS).parquet(f"{src}/*")
        J.start_workbook_stream(spark, stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()

    run()
    wb.where(~F.col("file_name").isin(half)).coalesce(1).write.parquet(f"{src}/part001")
    # The first file arrives again under a new path after the restart.
    wb.where(F.col("file_name") == half[0]).coalesce(1).write.parquet(f"{src}/part002")
    run()
    rows = spark.read.parquet(f"{scratch}/out/rows").drop("batch_id")
    expected, quarantine = W.import_workbooks(W.parse_workbooks(wb))
    assert rows.count() == expected.count()
    assert rows.select(expected.columns).exceptAll(expected).count() == 0
    q = spark.read.parquet(f"{scratch}/out/quarantine").drop("batch_id")
    assert q.count() == quarantine.count()
