"""Approximate reports against exact answers: the stated error bounds hold on every group."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from dockledger.operators import approx
from dockledger.plans import table_jobs
from dockledger.schemas import SUBMISSIONS

DIRS = ["sf0.01", "odd"]


def _exact_refs(subs):
    s = subs.distinct()
    return {
        (r.customer, r.month): (r.refs, r.n)
        for r in s.groupBy("customer", F.trunc("submitted_at", "month").alias("month"))
        .agg(F.countDistinct("reference_number").alias("refs"), F.count(F.lit(1)).alias("n"))
        .collect()
    }


def _check_refs(got_df, exact):
    got = {(r.customer, r.month): (r.approx_refs, r.n_submissions) for r in got_df.collect()}
    assert set(got) == set(exact)
    for key, (refs, n) in exact.items():
        est, n_got = got[key]
        assert n_got == n, key
        if refs < approx.EXACT_BELOW:
            assert est == refs, key
        else:
            assert abs(est - refs) <= 0.05 * refs, (key, est, refs)


@pytest.mark.parametrize("which", DIRS)
def test_distinct_references_within_bound(spark, which):
    d = os.path.join(data_root(), which)
    got = table_jobs.approx_distinct_references_by_customer(spark, d)
    _check_refs(got, _exact_refs(spark.read.parquet(f"{d}/submissions.parquet")))


def test_distinct_references_large_and_null_groups(spark):
    month = dt.datetime(2024, 3, 5, 10, 0, 0)
    rows = [(i, month, "CUS1", f"PO-{i}", "SPD", None, None) for i in range(1, 5001)]
    rows += [(6000 + i, month, "CUS1", f"PO-{i}", "SPD", None, None) for i in range(1, 300)]  # repeated refs
    rows += [(7000 + i, month, None, f"R{i % 40}", "LTL", None, None) for i in range(500)]  # null customer group
    rows += [(8000, month, "CUS2", None, "SPD", None, None), (8001, month, "CUS2", "po-1", "SPD", None, None),
             (8002, month, "CUS2", "PO-1", "SPD", None, None), (8002, month, "CUS2", "PO-1", "SPD", None, None)]
    subs = spark.createDataFrame(rows, SUBMISSIONS)
    exact = _exact_refs(subs)
    assert exact[("CUS1", dt.date(2024, 3, 1))] == (5000, 5299)
    assert exact[(None, dt.date(2024, 3, 1))] == (40, 500)
    assert exact[("CUS2", dt.date(2024, 3, 1))] == (2, 3)
    _check_refs(approx.approx_distinct_references_by_customer(subs), exact)


def _check_quantiles(got_df, ledger):
    groups = defaultdict(list)
    for r in ledger.select("department", "fee_type", "quantity").collect():
        groups[(r.department, r.fee_type)].append(r.quantity)
    got = {(r.department, r.fee_type): r for r in got_df.collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        n = len(values)
        assert row.n_lines == n, key
        present = sorted(v for v in values if v is not None)
        for f, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            if not present:
                assert v is None, key
                continue
            assert v in present, (key, f, v)
            below = sum(1 for x in present if x < v)
            upto = sum(1 for x in present if x <= v)
            m = len(present)
            assert below - 0.01 * m <= f * m <= upto + 0.01 * m, (key, f, v)


@pytest.mark.parametrize("which", DIRS)
def test_quantiles_within_rank_bound(spark, which):
    d = os.path.join(data_root(), which)
    got = table_jobs.approx_quantity_quantiles_by_fee(spark, d)
    _check_quantiles(got, spark.read.parquet(f"{d}/ledger_entries.parquet"))


@pytest.mark.parametrize("which", DIRS)
def test_daily_active_customers_within_bound(spark, which):
    d = os.path.join(data_root(), which)
    ledger = spark.read.parquet(f"{d}/ledger_entries.parquet")
    exact = {
        r.day: (r.c, r.n)
        for r in ledger.groupBy(F.to_date("submitted_at").alias("day"))
        .agg(F.countDistinct("customer").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = {r.day: (r.approx_customers, r.n_lines) for r in table_jobs.approx_daily_active_customers(spark, d).collect()}
    assert set(got) == set(exact)
    for day, (c, n) in exact.items():
        est, n_got = got[day]
        assert n_got == n, day
        assert abs(est - c) <= 0.05 * c, (day, est, c)
