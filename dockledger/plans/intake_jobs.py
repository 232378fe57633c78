"""Intake jobs that write the ledger, verdicts, rejected lines and attachments."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.ids import format_work_order_id
from dockledger.functions.stamps import truncate_to_seconds
from dockledger.operators.intake import IntakeResult, submit_work_orders
from dockledger.schemas import LEDGER, LEDGER_COLUMNS
from dockledger.sources import attachments as att
from dockledger.sources.ledger_store import LedgerStore, write_batches
from dockledger.sources.tables import IntakeTables


@dataclass
class IntakeRun:
    batch_id: int
    base: int
    result: IntakeResult
    out_dir: str


ALL_OUTPUTS = ("verdicts", "rejected_lines", "ledger")


def run_intake(spark: SparkSession, t: IntakeTables, store: LedgerStore, out_dir: str,
               attachments: DataFrame | None = None, batch_id: int | None = None,
               base: int | None = None, outputs: tuple = ALL_OUTPUTS) -> IntakeRun:
    """One intake batch end to end.

    Reads the id base from the store *before* writing, numbers the batch after
    it, then writes verdicts, rejected lines and (when given) attachments under
    ``out_dir`` and appends the ledger rows as batch ``batch_id`` (next free by
    default).  Rerunning with the same batch id gives the same ids and replaces
    only that batch, because the base is taken from earlier batches only.  A run that stops leaves no ledger rows.
    """
    replace = batch_id is not None
    if batch_id is None:
        batch_id = store.max_batch_id() + 1
    if base is None:
        base = store.max_wo_number(before_batch=batch_id)
    result = submit_work_orders(t.submissions, t.fee_lines, t.customers, t.fees, base=base, keep_judged=True)
    try:
        if "verdicts" in outputs:
            result.verdicts.write.mode("overwrite").parquet(f"{out_dir}/verdicts/batch_id={batch_id}")
        if "rejected_lines" in outputs:
            result.rejected_lines.write.mode("overwrite").parquet(f"{out_dir}/rejected_lines/batch_id={batch_id}")
        if attachments is not None:
            accepted = result.accepted("file_name")
            att.store_attachments(att.attachments_to_store(accepted, attachments), f"{out_dir}/attachments/batch_id={batch_id}")
            att.missing_attachments(accepted, attachments).write.mode("overwrite").parquet(
                f"{out_dir}/missing_attachments/batch_id={batch_id}"
            )
        store.append(result.rows, batch_id, base, replace)
    finally:
        result.release()
    return IntakeRun(batch_id=batch_id, base=base, result=result, out_dir=out_dir)


def month_batches(submissions: DataFrame) -> list:
    """The calendar months (first days) of the submissions, in order; one small row per month."""
    months = submissions.select(F.trunc(truncate_to_seconds(F.col("submitted_at")), "month").alias("m")).distinct()
    return [r.m for r in months.orderBy("m").collect()]


def incremental_intake(spark: SparkSession, t: IntakeTables, store: LedgerStore, work: str) -> DataFrame:
    """Intake as successive calendar-month batches appended to one ledger.

    All months are judged and numbered together and written once, in the ledger's own layout, to a new folder under
    ``work``, which must be on the ledger's file system.  Each month's files then only move into the ledger.  If the ledger
    has grown since, the month is written again with numbers behind the largest stored one.  Batch k gets batch id ``first + k``.
    A restart goes on with the first month whose batch is not finished, and gives no id twice.
    """
    first = store.earlier_max_batch_id() + 1
    months, done = month_batches(t.submissions), set(store.batch_ids())
    missing = [batch_id for batch_id in range(first, first + len(months)) if batch_id not in done]
    staged, found = f"{work}/staged-{uuid.uuid4().hex}", {}
    if missing:
        rows = submit_work_orders(t.submissions, t.fee_lines, t.customers, t.fees, base=store.max_wo_number(before_batch=first)).rows
        place = F.array_position(F.array(*[F.lit(m).cast("date") for m in months]), F.trunc("submitted_at", "month"))
        write_batches(rows.withColumn("batch_id", place + F.lit(first - 1)).where(F.col("batch_id").isin(missing)), staged)
        numbers = F.count(F.lit(1)).alias("n"), F.min("wo_number").alias("low"), F.max("wo_number").alias("top")
        found = {r.batch_id: r for r in spark.read.schema(LEDGER).parquet(staged).groupBy("batch_id").agg(*numbers).collect()}
    for batch_id in missing:
        base, files, month = store.max_wo_number(before_batch=batch_id), f"{staged}/batch={batch_id}", found.get(batch_id)
        if month is None:
            store.append(spark.createDataFrame([], LEDGER), batch_id, base, replace=False)
        elif month.low == base + 1:
            store.append_files(files, batch_id, month.n, month.top, base, replace=False)
        else:
            rows = spark.read.schema(LEDGER).parquet(files).withColumn("wo_number", F.col("wo_number") + F.lit(base + 1 - month.low))
            store.append(rows.withColumn("work_order_id", format_work_order_id(F.col("wo_number"))), batch_id, base, replace=False)
    return store.stored().where(F.col("batch_id") >= first).select(
        F.trunc("submitted_at", "month").alias("batch_month"), "work_order_id", "wo_number", "line_no", "submission_id", "department", "fee_type",
        "quantity", "customer", "submitted_at",
    )


def ledger_union(ledger: DataFrame, new_rows: DataFrame, batch_id: int) -> DataFrame:
    """Stored rows plus a new batch, matched by column name; nothing deduplicated."""
    new = new_rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return ledger.unionByName(new, allowMissingColumns=True).select(*LEDGER_COLUMNS)
