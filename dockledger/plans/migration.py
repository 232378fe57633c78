"""Workbook migration into the ledger, and the export/import round trip check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockledger.config import saved, small
from dockledger.functions.ids import format_work_order_id
from dockledger.operators.ordering import ordered_positions
from dockledger.schemas import LEDGER_VALUE_COLUMNS
from dockledger.sources import workbooks as wb
from dockledger.sources.ledger_store import LedgerStore


def migrate_workbooks(spark: SparkSession, workbooks: DataFrame, store: LedgerStore, work: str) -> DataFrame:
    """Append the valid rows of old workbooks to ``store`` as one batch under new global ids.

    Every file restarts its ids, so an imported order is a (source_file,
    work_order_id) pair.  Orders are ranked by (earliest time, file, old number,
    old id text) and numbered after the ledger's largest number; lines keep
    their sheet order.  Unreadable files and bad rows are written to
    ``work``/quarantine.
    """
    raw = wb.parse_workbooks(workbooks)
    raw.write.mode("overwrite").parquet(f"{work}/parsed")
    raw = spark.read.schema(raw.schema).parquet(f"{work}/parsed")
    rows, quarantine = wb.import_workbooks(raw)
    quarantine.write.mode("overwrite").parquet(f"{work}/quarantine")

    bid = store.max_batch_id() + 1
    base = store.max_wo_number(before_batch=bid)
    orders = rows.groupBy("source_file", "work_order_id").agg(
        F.min("submitted_at").alias("_first_at"), F.min("wo_number").alias("_old_number")
    )
    ranked = ordered_positions(orders, ["_first_at", "source_file", "_old_number", "work_order_id"], pos_col="_rank")
    ranked = ranked.select(
        "source_file",
        F.col("work_order_id").alias("old_id"),
        (F.col("_rank") + F.lit(base)).alias("new_number"),
    )
    w = Window.partitionBy("source_file", "work_order_id").orderBy("source_row")
    migrated = (
        rows.withColumn("line_no", F.row_number().over(w).cast("int"))
        .join(ranked, (rows["source_file"] == ranked["source_file"]) & (rows["work_order_id"] == ranked["old_id"]))
        .drop(ranked["source_file"])
        .select(
            "source_file",
            "source_row",
            "old_id",
            format_work_order_id(F.col("new_number")).alias("work_order_id"),
            F.col("new_number").alias("wo_number"),
            "line_no",
            "submitted_at",
            "reference_number",
            "customer",
            "carrier_type",
            "department",
            "fee_type",
            "quantity",
            "notes",
            "file_link",
            F.lit(None).cast("bigint").alias("submission_id"),
        )
    )
    migrated.write.mode("overwrite").parquet(f"{work}/migrated")
    migrated = spark.read.schema(migrated.schema).parquet(f"{work}/migrated")
    store.append(migrated.drop("source_file", "source_row", "old_id"), bid, base, replace=False)
    return migrated.select(
        "source_file", "source_row", "old_id", "work_order_id", "wo_number", "line_no", "submitted_at", "customer",
        "department", "fee_type", "quantity", "submission_id", F.lit(bid).cast("bigint").alias("batch_id"),
    )


def merge_workbooks(rows: DataFrame) -> DataFrame:
    """The imported ``rows`` of each order once, with ``n_files``, the number of files that hold the order.

    Orders of different files are copies if they share their id and have the same rows, each equally often.  The copy in the
    first file by name stays.  Rows are compared by two sums of 64-bit hashes, which do not depend on their order and are added up
    before the shuffle.
    """
    order = ["source_file", "work_order_id"]
    values = [x for c in LEDGER_VALUE_COLUMNS for x in (F.col(c), F.col(c).isNull())]  # hashing skips nulls
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20, 0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    orders = rows.groupBy(*order).agg(F.count("*").alias("n_rows"), *sums)
    kept = orders.groupBy("work_order_id", "n_rows", "sum_1", "sum_2").agg(F.min("source_file").alias("source_file"), F.count("*").alias("n_files"))
    return rows.join(kept.select(*order, "n_files"), order).select(*rows.columns, "n_files")


def round_trip(ledger: DataFrame) -> DataFrame:
    """:func:`rows_kept` of the ledger's own export."""
    return rows_kept(ledger, saved(wb.export_workbooks(ledger), "round-trip-books"))


def rows_kept(ledger: DataFrame, books: DataFrame) -> DataFrame:
    """Per customer: ledger rows, rows read from ``books`` and read rows equal to a ledger row (multiset).

    Both kinds of rows are counted side by side for each value, so they meet in one grouping and neither has to fit in memory.
    """
    # Read rows count under the customer whose workbook they came from.
    owners = small(books.select(F.col("file_name").alias("source_file"), F.col("customer").alias("owner")))
    back = wb.read_all_rows(wb.parse_workbooks(wb.as_workbook_table(books))).join(owners, "source_file")
    exported, read = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    rows = ledger.select(F.col("customer").alias("owner"), *LEDGER_VALUE_COLUMNS, exported.alias("exported"), read.alias("read")).unionByName(
        back.select("owner", *LEDGER_VALUE_COLUMNS, read.alias("exported"), exported.alias("read")))
    values = rows.groupBy("owner", *LEDGER_VALUE_COLUMNS).agg(F.sum("exported").alias("exported"), F.sum("read").alias("read"))
    return values.groupBy(F.col("owner").alias("customer")).agg(
        F.sum("exported").alias("n_exported"), F.sum("read").alias("n_read"), F.sum(F.least("exported", "read")).alias("n_equal")).where("n_exported > 0")
