"""Draft replay against a plain sequential model of the form's session state."""

from __future__ import annotations

import datetime as dt

import pytest

from dockledger.operators import drafts as D
from dockledger.schemas import DRAFT_EVENTS
from dockledger.sources.tables import read_table
from draft_model import run_sessions


def _inputs(spark, d):
    return read_table(spark, d, "draft_events"), read_table(spark, d, "customer_catalog"), read_table(spark, d, "fee_catalog")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("chunk", [3, D.CHUNK_EVENTS])
def test_replay_equals_sequential_model(spark, request, which, chunk):
    ev, cu, fe = _inputs(spark, request.getfixturevalue(which))
    r = D.replay(ev, cu, fe, chunk_events=chunk)
    customers = {x.customer for x in cu.collect()}
    pairs = {(x.department, x.fee_type) for x in fe.collect()}
    outcomes, pending, state = run_sessions([x.asDict() for x in ev.collect()], customers, pairs, r.default_customer)
    got = {x.event_seq: (x.status, x.fee_count) for x in D.draft_submit(r).collect()}
    assert got == {k: (v[0], v[1]) for k, v in outcomes.items()}
    acc = {(x.session_id, x.position): x.event_seq for x in D.draft_accumulate(r).collect()}
    assert acc == {(s, i + 1): e["event_seq"] for s, lines in pending.items() for i, e in enumerate(lines)}
    fields = {x.session_id: (x.customer, x.reference_number, x.carrier_type, x.notes, x.file_name)
              for x in D.draft_latest_fields(ev, cu, fe, r.default_customer).collect()}
    assert fields == {s: (*st["hdr"], st["notes"], st["file_name"]) for s, st in state.items()}
    rows = D.draft_ledger_rows(r).collect()
    expected = sorted(
        (k, e["fee_type"], e["quantity"], payload[0][1], payload[1])
        for k, (status, _, payload) in outcomes.items() if status == "ACCEPTED" for e in payload[3]
    )
    assert sorted((x.submission_id, x.fee_type, x.quantity, x.reference_number, x.notes) for x in rows) == expected


def test_one_session_walkthrough(spark):
    cu = spark.createDataFrame([("CUS100",)], "customer string")
    fe = spark.createDataFrame([("Receiving", 1, "Wrap Pallet")], "department string, dept_rank int, fee_type string")
    t0 = dt.datetime(2024, 1, 1, 9, 0, 0)

    def e(seq, kind, **kw):
        base = dict(session_id=1, event_seq=seq, event_time=t0 + dt.timedelta(minutes=seq), kind=kind, customer=None,
                    reference_number=None, carrier_type=None, notes=None, file_name=None, department=None,
                    fee_type=None, quantity=None)
        base.update(kw)
        return tuple(base[f.name] for f in DRAFT_EVENTS.fields)

    fee = dict(department="Receiving", fee_type="Wrap Pallet", quantity=2)
    events = [
        e(1, "add_fee", **fee),
        e(2, "submit"),
        e(3, "set_header", customer="CUS100", reference_number="PO-1", carrier_type="LTL"),
        e(4, "set_notes", notes="n1"),
        e(5, "add_fee", **fee),
        e(6, "submit"),
        e(7, "submit"),
        e(8, "add_fee", **fee),
        e(9, "submit"),
        e(9, "submit"),  # re-delivered copy
        e(10, "set_header", customer="CUS999", reference_number="", carrier_type="SPD"),  # ignored
        e(11, "SUBMIT"),  # unknown kind
    ]
    ev = spark.createDataFrame(events, DRAFT_EVENTS)
    r = D.replay(ev, cu, fe, chunk_events=2)
    got = {x.event_seq: (x.status, x.fee_count) for x in D.draft_submit(r).collect()}
    assert got == {2: ("REFERENCE_REQUIRED", 0), 6: ("ACCEPTED", 2), 7: ("NO_FEES", 0), 9: ("ACCEPTED", 1)}
    rows = D.draft_ledger_rows(r).orderBy("wo_number", "line_no").collect()
    assert [(x.work_order_id, x.submission_id, x.reference_number, x.notes) for x in rows] == [
        ("WO-000001", 6, "PO-1", "n1"), ("WO-000001", 6, "PO-1", "n1"), ("WO-000002", 9, "PO-1", "n1")
    ]
    rej = {(x.event_seq, x.reason): x.n for x in D.draft_event_rejections(ev, cu, fe).collect()}
    assert rej == {(9, "DUPLICATE"): 1, (10, "INVALID_HEADER"): 1, (11, "UNKNOWN_KIND"): 1}
    assert D.draft_accumulate(r).count() == 0
