"""Streaming jobs over draft events and arriving workbooks.

Every sink is a ``foreachBatch`` that writes the micro-batch as its own
``batch_id=<n>`` partition with dynamic partition overwrite: a replayed
micro-batch replaces exactly what it wrote before, so results are exactly
once even though ``foreachBatch`` itself is at least once.  Micro-batch
numbers restart at 0 with a new checkpoint, so a fixed offset is stored next
to the checkpoint when the job starts on a ledger that already has batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.config import settings
from dockledger.functions.stamps import attachment_path, truncate_to_seconds
from dockledger.operators.intake import number_orders
from dockledger.operators.ordering import apply_chunk_offsets, chunk_numbers
from dockledger.schemas import LEDGER_ROW
from dockledger.sources import workbooks as W
from dockledger.sources.ledger_store import LedgerStore
from dockledger.streaming.draft_state import session_records


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def batch_offset(spark: SparkSession, checkpoint: str, default: int) -> int:
    """The batch-id offset of a streaming job, fixed the first time it starts."""
    p, fs = _fs(spark, f"{checkpoint.rstrip('/')}/_batch_offset")
    if fs.exists(p):
        stream = fs.open(p)
        try:
            return int(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip())
        finally:
            stream.close()
    out = fs.create(p, True)
    try:
        out.write(bytearray(str(default).encode()))
    finally:
        out.close()
    return default


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(root)
    )


def ledger_rows_from_records(records: DataFrame, base: int) -> DataFrame:
    """Ledger rows of the accepted submits among one micro-batch's session records."""
    subs = records.where((F.col("record") == "submit") & (F.col("status") == "ACCEPTED")).select(
        F.col("event_seq").alias("submission_id"),
        truncate_to_seconds(F.col("event_time")).alias("submitted_at"),
        "customer",
        "reference_number",
        "carrier_type",
        "notes",
        "file_name",
    )
    orders = number_orders(subs, base)
    lines = records.where(F.col("record") == "line").select(
        F.col("event_seq").alias("submission_id"), "line_seq", "department", "dept_rank", "fee_type", "quantity"
    )
    numbered, offsets, chunk_keys = chunk_numbers(lines, ["submission_id"], ["dept_rank"], "line_seq", "line_no")
    rows = apply_chunk_offsets(numbered, offsets.join(orders, "submission_id"), chunk_keys, "line_no").select(
        "submitted_at",
        "work_order_id",
        "reference_number",
        "department",
        "customer",
        "carrier_type",
        "fee_type",
        "quantity",
        F.coalesce("notes", F.lit("")).alias("notes"),
        attachment_path(F.col("submitted_at"), F.col("file_name")).alias("file_link"),
        "wo_number",
        "line_no",
        "submission_id",
    )
    return rows.select([F.col(f.name).cast(f.dataType) for f in LEDGER_ROW.fields])


# Keeps lists that can be appended to.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DRAFT_OUTPUTS = ("ledger", "states", "submits", "verdict_counts", "late")


def start_draft_stream(spark: SparkSession, events: DataFrame, customers: DataFrame, fees: DataFrame,
                       default_customer: str, store: LedgerStore, out_dir: str, checkpoint: str,
                       available_now: bool = True, outputs: tuple = DRAFT_OUTPUTS):
    """Start the draft-event stream: ledger appends, session snapshots, verdict counts, late events.

    Each micro-batch n (plus the stored offset) writes ``batch_id=n`` under the
    ledger store and under ``out_dir``/{states,submits,verdict_counts,late},
    limited to ``outputs``.  The id base is read from earlier ledger batches
    only, before writing.
    """
    offset = batch_offset(spark, checkpoint, store.max_batch_id() + 1)
    records = session_records(events, customers, fees, default_customer)

    def sink(df: DataFrame, epoch: int) -> None:
        bid = offset + epoch
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if "ledger" in outputs:
                base = store.max_wo_number(before_batch=bid)
                store.append(ledger_rows_from_records(df, base), bid, base)
            if "states" in outputs:
                _write_batch(
                    df.where(F.col("record") == "state").select(
                        "session_id", "n_pending", "customer", "reference_number", "last_seq", "n_submits", "n_accepted"
                    ),
                    f"{out_dir}/states",
                    bid,
                )
            submits = df.where(F.col("record") == "submit").select(
                "session_id", "event_seq", "event_time", "status", "fee_count"
            )
            if "submits" in outputs:
                _write_batch(submits, f"{out_dir}/submits", bid)
            if "verdict_counts" in outputs:
                _write_batch(
                    submits.groupBy(F.to_date("event_time").alias("day"), "status").agg(
                        F.count(F.lit(1)).alias("n_submits"), F.sum("fee_count").cast("bigint").alias("n_lines")
                    ),
                    f"{out_dir}/verdict_counts",
                    bid,
                )
            if "late" in outputs:
                _write_batch(
                    df.where(F.col("record") == "late").select("session_id", "event_seq"), f"{out_dir}/late", bid
                )
        finally:
            df.unpersist()

    w = records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):  # a query keeps those it starts with
        return w.start()


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What the micro-batches wrote under ``path``; no rows if none wrote there."""
    p, fs = _fs(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(p) else spark.createDataFrame([], schema)


def open_drafts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest snapshot of every session written by the draft stream."""
    states = _written(spark, f"{out_dir}/states", "session_id long, n_pending long, customer string, reference_number string, "
                      "last_seq long, n_submits long, n_accepted long, batch_id long")
    latest = states.groupBy("session_id").agg(F.max(F.struct("last_seq", "batch_id", *[c for c in states.columns
                                                                                        if c not in ("session_id", "last_seq", "batch_id")])).alias("s"))
    return latest.select(
        "session_id",
        F.col("s.n_pending").alias("n_pending"),
        F.col("s.customer").alias("customer"),
        F.col("s.reference_number").alias("reference_number"),
        F.col("s.last_seq").alias("last_seq"),
        F.col("s.n_submits").alias("n_submits"),
        F.col("s.n_accepted").alias("n_accepted"),
    )


def verdict_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Submit outcomes per day and status, summed over the micro-batches' partial counts."""
    parts = _written(spark, f"{out_dir}/verdict_counts", "day date, status string, n_submits long, n_lines long, batch_id long")
    return parts.groupBy("day", "status").agg(
        F.sum("n_submits").cast("bigint").alias("n_submits"), F.sum("n_lines").cast("bigint").alias("n_lines")
    )


def imported_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of all workbooks that the stream has imported."""
    return _written(spark, f"{out_dir}/rows", W.IMPORT_SCHEMA + ", batch_id long")


def start_workbook_stream(spark: SparkSession, workbooks: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True):
    """Import workbook files as they arrive; each file once, rows and quarantine per micro-batch.

    The stream's state keeps the names of all files seen, so one that is delivered again is not imported twice,
    also after a restart.
    """
    offset = batch_offset(spark, checkpoint, 0)

    def sink(df: DataFrame, epoch: int) -> None:
        raw = W.parse_workbooks(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows, quarantine = W.import_workbooks(raw)
            _write_batch(rows, f"{out_dir}/rows", offset + epoch)
            _write_batch(quarantine, f"{out_dir}/quarantine", offset + epoch)
        finally:
            raw.unpersist()

    workbooks = workbooks.select("file_name", "content").dropDuplicates(["file_name"])
    w = workbooks.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}):
        return w.start()
