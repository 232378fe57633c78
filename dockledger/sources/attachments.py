"""Attachment storage: the file bytes of accepted orders, unchanged, keyed by submission.

The uploaded name is data: it goes into the link text and a column, never into
a filesystem path.  Bytes are stored in a Parquet table keyed by submission_id
with the order's link, so any number of orders can share a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.functions.stamps import attachment_path

STORED = "submission_id bigint, file_link string, file_name string, content binary"


def _content_facts() -> list[Column]:
    return [F.length("content").cast("bigint").alias("n_bytes"), F.sha2(F.col("content"), 256).alias("sha256")]


def named_orders(accepted: DataFrame) -> DataFrame:
    """Accepted orders that name a file: submission_id, file_name, file_link."""
    return accepted.where(F.col("file_name").isNotNull() & (F.col("file_name") != "")).select(
        "submission_id", "file_name", attachment_path(F.col("submitted_at"), F.col("file_name")).alias("file_link")
    )


def attachments_to_store(accepted: DataFrame, attachments: DataFrame) -> DataFrame:
    """One row per named accepted order with an upload: the bytes under the order's link.

    Re-delivered upload rows are identical; one per submission_id is kept.  The
    join comes first, so that only bytes to store are deduplicated.
    """
    wanted = named_orders(accepted).join(attachments.select("submission_id", "content"), "submission_id")
    return wanted.dropDuplicates(["submission_id"]).select("submission_id", "file_link", "file_name", "content")


def upload_facts(attachments: DataFrame) -> DataFrame:
    """submission_id, file_name, n_bytes and SHA-256 of each upload once; the bytes stay where they are read."""
    facts = attachments.select("submission_id", "file_name", *_content_facts())
    return facts.dropDuplicates(["submission_id"])


def files_to_store(accepted: DataFrame, attachments: DataFrame) -> DataFrame:
    """What :func:`stored_summary` gives for :func:`attachments_to_store`, without moving any bytes."""
    return named_orders(accepted).join(upload_facts(attachments).drop("file_name"), "submission_id")


def missing_attachments(accepted: DataFrame, attachments: DataFrame) -> DataFrame:
    """Named accepted orders with no upload row: submission_id, work_order_id, file_name."""
    ups = attachments.select("submission_id")
    named = accepted.where(F.col("file_name").isNotNull() & (F.col("file_name") != ""))
    return named.join(ups, "submission_id", "left_anti").select("submission_id", "work_order_id", "file_name")


def orphan_attachments(submissions_judged: DataFrame, attachments: DataFrame) -> DataFrame:
    """Uploads that belong to no accepted order with a file name, with the reason."""
    ups = upload_facts(attachments)
    s = submissions_judged.select(
        "submission_id",
        F.col("status").alias("_status"),
        (F.col("file_name").isNotNull() & (F.col("file_name") != "")).alias("_named"),
    )
    j = ups.join(s, "submission_id", "left")
    reason = (
        F.when(F.col("_status").isNull(), F.lit("NO_SUBMISSION"))
        .when(F.col("_status") != "ACCEPTED", F.lit("NOT_ACCEPTED"))
        .when(~F.col("_named"), F.lit("NO_FILE_NAME"))
    )
    return j.select("submission_id", "file_name", "n_bytes", reason.alias("reason")).where(F.col("reason").isNotNull())


def store_attachments(rows: DataFrame, root: str) -> None:
    """Write the stored-attachment rows (replacing an earlier run of the same store)."""
    rows.write.mode("overwrite").parquet(root)


def read_stored(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(root)


def stored_summary(stored: DataFrame) -> DataFrame:
    """submission_id, file_link, file_name, n_bytes and the SHA-256 of the stored bytes."""
    return stored.select("submission_id", "file_link", "file_name", *_content_facts())


def attachment_volume_by_month(stored_with_time: DataFrame) -> DataFrame:
    """Per month of the order: stored files, their bytes, the largest and the empty ones."""
    return stored_with_time.groupBy(F.trunc("submitted_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_bytes").cast("bigint").alias("total_bytes"),
        F.max("n_bytes").alias("max_bytes"),
        F.count(F.when(F.col("n_bytes") == 0, 1)).alias("n_empty"),
    )


def shared_contents(summary: DataFrame) -> DataFrame:
    """Per SHA-256 stored under more than one order: size, orders, names and the bytes a shared copy saves.

    ``summary`` is :func:`stored_summary` output (one row per order).  Uploads
    are saved once per order, so the same document sent with many orders is
    stored many times; ``wasted_bytes`` is what keeping one copy would save.
    Every aggregate combines map-side, so one content stored under a large
    share of all orders is reduced before the shuffle.
    """
    g = summary.groupBy("sha256").agg(
        F.max("n_bytes").alias("n_bytes"),
        F.count(F.lit(1)).alias("n_orders"),
        F.countDistinct("file_name").alias("n_file_names"),
        F.min(F.struct("submission_id", "file_link")).alias("_first"),
    )
    return g.where(F.col("n_orders") > 1).select(
        "sha256",
        "n_bytes",
        "n_orders",
        "n_file_names",
        ((F.col("n_orders") - 1) * F.col("n_bytes")).cast("bigint").alias("wasted_bytes"),
        F.col("_first")["submission_id"].alias("first_submission_id"),
        F.col("_first")["file_link"].alias("first_file_link"),
    )
