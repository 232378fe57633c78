"""Shared stored contents: one row per content stored under several orders."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from dockledger.sources import attachments as att


def test_shared_contents_counts_orders_names_and_saved_bytes(spark):
    # Made-up upload bytes: one document sent with a thousand orders, one with two, one alone.
    hot, pair, alone = b"%PDF-1.4 bill of lading", b"packing list", b""
    rows = [(i, f"uploads/20240101_000000_bol{i % 3}.pdf", f"bol{i % 3}.pdf", hot) for i in range(1, 1001)]
    rows += [(2001, "uploads/x_a.txt", "a.txt", pair), (2000, "uploads/x_b.txt", "b.txt", pair), (3000, "uploads/y", "y", alone)]
    stored = spark.createDataFrame(rows, att.STORED)
    got = {r.sha256: r for r in att.shared_contents(att.stored_summary(stored)).collect()}
    h, p = hashlib.sha256(hot).hexdigest(), hashlib.sha256(pair).hexdigest()
    assert set(got) == {h, p}
    assert (got[h].n_orders, got[h].n_file_names, got[h].n_bytes, got[h].wasted_bytes) == (1000, 3, len(hot), 999 * len(hot))
    assert (got[h].first_submission_id, got[h].first_file_link) == (1, "uploads/20240101_000000_bol1.pdf")
    assert (got[p].n_orders, got[p].n_file_names, got[p].first_submission_id, got[p].first_file_link) == (
        2, 2, 2000, "uploads/x_b.txt")
    assert stored.where(F.length("content") == 0).count() == 1
