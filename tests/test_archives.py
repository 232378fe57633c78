"""Documents packed into archives for invoicing come back unchanged."""

import datetime as dt
from hashlib import sha256

from pyspark.sql import functions as F

from dockledger.plans import table_jobs
from dockledger.sources.archives import plan_archives, read_archives, write_archives


def test_archives_hold_every_document_of_their_customer_and_month_once(spark, scratch):
    # Made-up documents; names hold path pieces, and a busy customer needs several archives.
    names = ["a/../b.pdf", "c\\d.pdf", "ü ö.pdf", "same.pdf", "same.pdf"]
    orders = [(i, f"WO-{i:06d}", ["ACME", "a/b", "a_b"][i % 3], dt.datetime(2024, 1 + i % 2, 5), names[i % 5]) for i in range(60)]
    content = {i: bytes([i]) * (i * 40) for i in range(60) if i != 7}
    uploads = spark.createDataFrame([(i, c) for i, c in content.items()] * 2, "submission_id long, content binary")
    plan = plan_archives(spark.createDataFrame(orders, "submission_id long, work_order_id string, customer string, submitted_at timestamp_ntz, file_name string"),
                         uploads.distinct().select("submission_id", F.length("content").alias("n_bytes")), archive_bytes=5000)
    n = write_archives(plan, uploads, f"{scratch}/zips")
    back = {(r.archive_name, r.entry_name): (r.n_bytes, r.sha256) for r in read_archives(spark, f"{scratch}/zips").collect()}
    rows = plan.collect()
    assert n == len({a for a, _ in back}) > 6 and len(back) == len(rows) == 59
    owners = {}
    for r in rows:
        data = content[r.submission_id]
        assert back[r.archive_name, r.entry_name] == (len(data), sha256(data).hexdigest())
        assert r.entry_name.startswith(r.work_order_id) and not set(r.entry_name) & {"/", "\\"}
        assert owners.setdefault(r.archive_name, (r.customer, r.month)) == (r.customer, r.month)


def test_the_job_packs_what_the_attachment_store_keeps(spark, small_dir):
    columns = ["submission_id", "n_bytes", "sha256"]
    packed, kept = (sorted(map(tuple, job(spark, small_dir).select(columns).collect())) for job in (table_jobs.invoice_document_archives, table_jobs.attachment_store))
    assert packed == kept and packed
