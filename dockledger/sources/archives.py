"""Zip archives of the documents that go along with invoices.

An archive holds documents of one customer and one month.  A month with many documents is dealt over several archives of
about ``ARCHIVE_BYTES``, so a task never packs more than that.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.sources.workbooks import write_workbook_files

ARCHIVE_BYTES = 64 << 20


def plan_archives(orders: DataFrame, sizes: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """``orders`` (submission_id, work_order_id, customer, submitted_at, file_name) that have a document, with month, archive_name and entry_name.

    ``sizes`` has submission_id and n_bytes of each document.  Names of entries start with the work order's id.  In them and in the archives' names,
    plain letters, digits and a few signs stay and everything else becomes ``_``; a digest keeps customers apart.
    """
    documents = orders.join(sizes, "submission_id").withColumn("month", F.trunc("submitted_at", "month"))
    group = ["customer", "month"]
    parts = documents.groupBy(*group).agg(F.expr(f"sum(n_bytes) div {archive_bytes} + 1").alias("n_parts"))
    part = F.pmod(F.xxhash64("submission_id"), F.col("n_parts"))

    def plain(text: str) -> Column:
        return F.substring(F.regexp_replace(text, "[^A-Za-z0-9._-]", "_"), 1, 60)

    archive = F.format_string("%s_%s_%s_%05d.zip", F.date_format("month", "yyyy-MM"), plain("customer"), F.substring(F.sha2("customer", 256), 1, 16), part)
    entry = F.format_string("%s_%d_%s", "work_order_id", "submission_id", plain("file_name"))
    return documents.join(parts, group).select("submission_id", "work_order_id", "customer", "month", archive.alias("archive_name"), entry.alias("entry_name"))


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for name, documents in groupby(rows, lambda row: row[0]):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as archive:
            for _, entry, content in documents:
                archive.writestr(zipfile.ZipInfo(entry), content, zipfile.ZIP_DEFLATED)
        yield pa.RecordBatch.from_pydict({"file_name": pa.array([name], pa.string()), "content": pa.array([packed.getvalue()], pa.binary())})


def write_archives(plan: DataFrame, attachments: DataFrame, root: str) -> int:
    """Pack the planned documents into files under ``root``; the number of archives.

    ``attachments`` may repeat rows.
    """
    wanted = plan.select("submission_id", "archive_name", "entry_name").join(attachments.select("submission_id", "content"), "submission_id").dropDuplicates(["submission_id"])
    dealt = wanted.select("archive_name", "entry_name", "content").repartition("archive_name").sortWithinPartitions("archive_name", "entry_name")
    return write_workbook_files(dealt.mapInArrow(_pack, "file_name string, content binary"), root).count()


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, content in zip(batch["archive_name"].to_pylist(), batch["content"]):
            found = []
            with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                for entry in archive.namelist():
                    document = archive.read(entry)
                    found.append({"archive_name": name, "entry_name": entry, "n_bytes": len(document), "sha256": sha256(document).hexdigest()})
            yield pa.RecordBatch.from_pylist(found)


def read_archives(spark: SparkSession, root: str) -> DataFrame:
    """archive_name, entry_name, n_bytes and sha256 of every document in the archives under ``root``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(root)
    name = F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name")
    return files.select(name, "content").mapInArrow(_unpack, "archive_name string, entry_name string, n_bytes long, sha256 string")
