"""Per-session draft state kept by a Structured Streaming query.

A session's header, notes, file and counters are one value.  Its pending fee lines are a list, to which new ones are
only appended.  Lines go there as they are read, in any order.  As every submit with a reference clears the
list, a line belongs to the first such submit after it, so only the other events of a micro-batch have to be put in order.
A task thus never holds a busy session's lines, only the numbers of its new events and the last few lines.

An event at or below the last number applied in earlier micro-batches is late and changes nothing.  Catalog checks are done
beforehand by a stream-static broadcast join.

The last few new lines wait in memory for the end of the micro-batch, and are stored only if no submit takes them.

Spark hands rows to a stateful Python step cell by cell, which costs far more than the step itself.  An event's values
therefore travel as one JSON text, and what comes back is grouped in a few structs.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from dockledger.operators.checks import carrier_ok, quantity_ok
from dockledger.sources.catalogs import fee_pair_flag, known_customer_flag

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


HEADER = {"customer": S, "reference_number": S, "carrier_type": S, "notes": S, "file_name": S}
LINE = {"line_seq": L, "department": S, "dept_rank": I, "fee_type": S, "quantity": L}
LINE_VALUES = ("department", "dept_rank", "fee_type", "quantity")
COUNTERS = {"n_pending": L, "last_seq": L, "n_submits": L, "n_accepted": L}

OUTCOME = {"event_time": S, "status": S, "fee_count": L}

# ``record`` is submit (an outcome with its header), line (of an accepted submit), state (the session after the
# micro-batch) or late.
PARTS = {"outcome": OUTCOME, "header": HEADER, "line": LINE, "counters": COUNTERS}
OUTPUT = _struct(record=S, session_id=L, event_seq=L, **{name: _struct(**fields) for name, fields in PARTS.items()})
RECORD = Row(*OUTPUT.names)

LINES_AT_ONCE = 1000


class DraftSession(StatefulProcessor):
    """Applies the events of one session."""

    def __init__(self, default_customer: str) -> None:
        self.start = dict.fromkeys(HEADER) | dict.fromkeys(COUNTERS, 0)
        self.start |= {"customer": default_customer, "reference_number": "", "carrier_type": "SPD", "notes": "", "last_seq": None}

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.session = handle.getValueState("session", _struct(**HEADER, **COUNTERS))
        self.pending = handle.getListState("pending", _struct(**LINE))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        def record(kind: str, number: int | None, outcome: dict | None = None, header: dict | None = None, line: dict | None = None,
                   counters: dict | None = None) -> Row:
            return RECORD(kind, key[0], number, outcome, header, line, counters)

        def outcome(order: dict, status: str, n: int) -> Row:
            return record("submit", order["event_seq"], {"event_time": order["event_time"], "status": status, "fee_count": n},
                          {name: order[name] for name in HEADER})

        now = dict(zip(self.start, self.session.get() or self.start.values()))
        stored = now["n_pending"] > 0
        seen, lines, others = set(), [], []
        for row in rows:
            number = row.event_seq
            if number in seen:
                continue
            seen.add(number)
            if now["last_seq"] is not None and number <= now["last_seq"]:
                yield record("late", number)
                continue
            event = json.loads(row.event)
            if event["kind"] == "add_fee":
                if event["fee_ok"]:
                    if len(lines) == LINES_AT_ONCE:
                        self.pending.appendList(lines)
                        stored, lines = True, []
                    lines.append((number, *map(event.get, LINE_VALUES)))
                    now["n_pending"] += 1
            elif event["kind"] in ("set_header", "set_notes", "set_file", "submit"):
                others.append((number, event))

        closing = []
        for number, event in sorted(others, key=lambda e: e[0]):
            if event["kind"] == "set_header" and event["hdr_ok"]:
                now |= {name: event.get(name) for name in ("customer", "reference_number", "carrier_type")}
            elif event["kind"] == "set_notes":
                now["notes"] = event.get("notes") or ""
            elif event["kind"] == "set_file":
                now["file_name"] = event.get("file_name") or None
            elif event["kind"] == "submit":
                now["n_submits"] += 1
                order = {name: now[name] for name in HEADER} | {"event_seq": number, "event_time": event["event_time"]}
                if (now["reference_number"] or "").strip():
                    closing.append(order)
                else:
                    yield outcome(order, "REFERENCE_REQUIRED", 0)
        if closing:
            ends, counts, left = [order["event_seq"] for order in closing], [0] * len(closing), []
            for line in chain(self.pending.get() if stored else (), lines):
                at = bisect_left(ends, line[0])
                if at == len(ends):
                    left.append(tuple(line))
                else:
                    counts[at] += 1
                    yield record("line", ends[at], line=dict(zip(LINE, line)))
            if stored:
                self.pending.clear()
            lines, now["n_pending"] = left, len(left)
            for order, n in zip(closing, counts):
                now["n_accepted"] += n > 0
                yield outcome(order, "ACCEPTED" if n else "NO_FEES", n)
        if lines:
            self.pending.appendList(lines)
        now["last_seq"] = max([now["last_seq"] or 0, *seen])
        self.session.update(tuple(now.values()))
        yield record("state", None, header={name: now[name] for name in HEADER}, counters={name: now[name] for name in COUNTERS})


def flag_events(events: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    """Add hdr_ok, fee_ok and dept_rank with broadcast joins (works on a stream)."""
    ev = known_customer_flag(events, customers, out="_customer_ok")
    ev = fee_pair_flag(ev, fees, out="_pair_ok", rank_out="dept_rank")
    return ev.select(
        "session_id", "event_seq", "event_time", "kind", "customer", "reference_number", "carrier_type", "notes",
        "file_name", "department", "dept_rank", "fee_type", "quantity",
        (F.col("_customer_ok") & carrier_ok()).alias("hdr_ok"),
        (F.col("_pair_ok") & quantity_ok()).alias("fee_ok"),
    )


def session_records(events: DataFrame, customers: DataFrame, fees: DataFrame, default_customer: str) -> DataFrame:
    """The stateful per-session replay of a stream of draft events; it needs the RocksDB state store."""
    flagged = flag_events(events, customers, fees).withColumn("event_time", F.col("event_time").cast("string"))
    values = F.to_json(F.struct(*[c for c in flagged.columns if c not in ("session_id", "event_seq")]), {"ignoreNullFields": "true"})
    replayed = flagged.select("session_id", "event_seq", values.alias("event")).groupBy("session_id")
    records = replayed.transformWithState(DraftSession(default_customer), OUTPUT, "Append", "None")
    return records.select("record", "session_id", "event_seq", *[f"{part}.*" for part in PARTS]).withColumn("event_time", F.col("event_time").cast("timestamp_ntz"))
