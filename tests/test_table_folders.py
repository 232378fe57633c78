"""Streams over tables that are stored as folders of part files, as any large table is."""

from pyspark.sql import functions as F

from dockledger.plans import table_jobs as jobs
from dockledger.schemas import TABLES
from dockledger.sources.tables import read_table

LARGE = 2**53  # floats can't hold the odd numbers above this


def _folders(spark, source, target, change):
    for name in ("customer_catalog", "fee_catalog", "draft_events", "ledger_workbooks"):
        table = read_table(spark, source, name)
        (change(table) if name == "draft_events" else table).repartition(3).write.parquet(f"{target}/{name}.parquet")


def test_streams_equal_the_batch_replay(spark, small_dir, scratch):
    _folders(spark, small_dir, scratch, lambda ev: ev.withColumn("quantity", F.when(F.col("quantity") > 0, F.col("quantity") + LARGE).otherwise(F.col("quantity"))))

    def rows(df):
        return sorted(map(tuple, df.select("wo_number", "line_no", "customer", "department", "fee_type", "quantity").collect()))

    streamed = rows(jobs.stream_ledger_append(spark, scratch))
    assert streamed == rows(jobs.draft_event_replay(spark, scratch)) and any(r[-1] > LARGE and r[-1] % 2 for r in streamed)
    assert jobs.workbook_stream_import(spark, scratch).count() == jobs.workbook_import(spark, small_dir).count() > 0


def test_streams_without_submits_have_no_counts(spark, small_dir, scratch):
    _folders(spark, small_dir, scratch, lambda ev: ev.filter("kind != 'submit'"))
    assert jobs.stream_verdict_counts(spark, scratch).collect() == []
    assert jobs.stream_open_drafts(spark, scratch).count() > 0
    assert set(TABLES["draft_events"].names) == set(read_table(spark, scratch, "draft_events").columns)
