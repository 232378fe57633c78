"""What a session keeps in the state store."""

import json
from types import SimpleNamespace

from dockledger.streaming.draft_state import LINES_AT_ONCE, DraftSession


class Stored:
    """A value or list in memory that counts how many lines were written to it."""

    def __init__(self):
        self.value, self.lines, self.written = None, [], 0

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value if self.value is not None else iter([*self.lines]) if self.lines else None

    def update(self, value):
        self.value = value

    def appendList(self, lines):
        self.lines += lines
        self.written += len(lines)

    def clear(self):
        self.lines = []


def session():
    handle = SimpleNamespace(getValueState=lambda *_: Stored(), getListState=lambda *_: Stored())
    draft = DraftSession("CUS100")
    draft.init(handle)
    return draft


def events(numbers, submits):
    """Made-up events: a fee for each number, then submits."""
    fee = {"kind": "add_fee", "fee_ok": True, "department": "Receiving", "dept_rank": 1, "fee_type": "Wrap Pallet", "quantity": 2}
    header = {"kind": "set_header", "hdr_ok": True, "customer": "CUS100", "reference_number": "PO-1", "carrier_type": "LTL"}
    found = [(0, header)] + [(n, fee) for n in numbers] + [(n, {"kind": "submit", "event_time": "2024-05-06 07:08:09"}) for n in submits]
    return [SimpleNamespace(event_seq=n, event=json.dumps(event)) for n, event in found]


def test_lines_that_are_submitted_at_once_are_not_stored():
    draft = session()
    records = list(draft.handleInputRows((7,), iter(events([1, 2, 3, 4, 5, 6, 7, 9, 10], [8])), None))
    assert [r.line["line_seq"] for r in records if r.record == "line"] == [1, 2, 3, 4, 5, 6, 7]
    assert [line[0] for line in draft.pending.lines] == [9, 10] and draft.pending.written == 2
    assert records[-1].counters["n_pending"] == 2


def test_many_lines_do_not_wait_in_memory():
    draft = session()
    n = 3 * LINES_AT_ONCE + 5
    records = list(draft.handleInputRows((7,), iter(events(range(1, n + 1), [n + 1])), None))
    assert sum(r.record == "line" for r in records) == n and draft.pending.written == 3 * LINES_AT_ONCE
    assert draft.pending.lines == [] and records[-1].counters["n_pending"] == 0
