"""Draft sessions replayed in batch.

A form session holds a header (customer, reference, carrier), notes, a file and
pending fee lines.  Events apply in ``event_seq`` order per session:

* ``set_header`` replaces the header unless the customer is not a catalog code
  or the carrier is not exactly SPD or LTL (then it is ignored);
* ``set_notes`` and ``set_file`` replace notes and file ('' or null removes the file);
* ``add_fee`` appends a line when (department, fee) is a catalog pair and the
  quantity is at least 1;
* ``submit`` fails with REFERENCE_REQUIRED on a blank reference and changes
  nothing; otherwise it is ACCEPTED when fees are pending (emitting the order
  and clearing only the fees) or NO_FEES.

Clearing an empty list changes nothing, so *every* submit with a non-blank
reference closes a segment of the fee list.  Replay therefore needs no
recursion: carry the header forward (last valid value), number segments by a
running count of closing submits, and a closing submit is accepted when its
segment holds a fee.  Both scans are chunked (see ``ordering.keyed_last``) so a
session with a large share of all events does not land in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockledger.config import reliable_checkpoint
from dockledger.functions.stamps import attachment_path, truncate_to_seconds
from dockledger.functions.text import is_blank
from dockledger.operators.checks import carrier_ok, quantity_ok
from dockledger.operators.ordering import (
    apply_chunk_offsets,
    chunk_numbers,
    chunked_row_number,
    keyed_count_before,
    keyed_last,
)
from dockledger.sources.catalogs import DEPARTMENT_TABS, customer_catalog, department_tabs, fee_pair_flag, known_customer_flag

KINDS = ["set_header", "set_notes", "set_file", "add_fee", "submit"]

# Event numbers per chunk; they are unique, so this bounds the events of each window task.
CHUNK_EVENTS = 1 << 20


def lowest_customer(customers: DataFrame) -> str:
    """The default customer of a new session when none is given: the lowest catalog code."""
    return customer_catalog(customers).agg(F.min("customer")).first()[0]


def flag_events(draft_events: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    """Distinct events with what each one would change (catalog checks by broadcast join)."""
    return _flags(draft_events.distinct(), customers, fees)


def prepare_events(draft_events: DataFrame, customers: DataFrame, fees: DataFrame,
                   chunk_events: int = CHUNK_EVENTS) -> DataFrame:
    """Distinct events with their chunk and what each one would change."""
    return flag_events(draft_events, customers, fees).withColumn("_chunk", F.expr(f"event_seq div {chunk_events}"))


def _flags(ev: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    ev = known_customer_flag(ev, customers, out="_customer_ok")
    ev = fee_pair_flag(ev, fees, out="_fee_ok", rank_out="dept_rank")
    kind = F.col("kind")
    header_ok = F.col("_customer_ok") & carrier_ok()
    return (
        ev.withColumn("known_kind", F.coalesce(kind.isin(*KINDS), F.lit(False)))
        .withColumn(
            "hdr",
            F.when(
                (kind == "set_header") & header_ok,
                F.struct(
                    F.col("customer").alias("customer"),
                    F.col("reference_number").alias("reference_number"),
                    F.col("carrier_type").alias("carrier_type"),
                ),
            ),
        )
        .withColumn("notes_v", F.when(kind == "set_notes", F.struct(F.coalesce("notes", F.lit("")).alias("v"))))
        .withColumn(
            "file_v",
            F.when(kind == "set_file", F.struct(F.when(F.col("file_name") != "", F.col("file_name")).alias("v"))),
        )
        .withColumn("fee_applied", (kind == "add_fee") & F.col("_fee_ok") & quantity_ok())
        .withColumn("is_submit", F.coalesce(kind == "submit", F.lit(False)))
        .withColumn(
            "reject_reason",
            F.when(~F.col("known_kind"), F.lit("UNKNOWN_KIND"))
            .when((kind == "set_header") & ~header_ok, F.lit("INVALID_HEADER"))
            .when((kind == "add_fee") & ~F.col("_fee_ok"), F.lit("INVALID_FEE"))
            .when((kind == "add_fee") & ~quantity_ok(), F.lit("INVALID_QUANTITY")),
        )
        .drop("_customer_ok", "_fee_ok")
    )


@dataclass
class DraftReplay:
    """The replayed event log: per-event state, applied fees and submit outcomes."""

    events: DataFrame  # every distinct event with cur_hdr, cur_notes_seq, cur_file, seg, closing
    fees: DataFrame  # applied add_fee events with their segment
    outcomes: DataFrame  # one row per submit event
    pending: DataFrame  # fees still pending at the end of the log
    notes: DataFrame  # the text of each set_notes event, repeats included
    default_customer: str


def replay(draft_events: DataFrame, customers: DataFrame, fees: DataFrame, default_customer: str | None = None,
           chunk_events: int = CHUNK_EVENTS) -> DraftReplay:
    """Replay every session of the event log."""
    if default_customer is None:
        default_customer = lowest_customer(customers)
    # The header and file live on in hdr and file_v.  Of notes, which can be long, only the event that set them is carried along.
    ev = prepare_events(draft_events.withColumn("notes", F.lit(None).cast("string")), customers, fees, chunk_events)
    ev = ev.withColumn("notes_seq", F.when(F.col("kind") == "set_notes", F.col("event_seq"))).drop(
        "kind", "customer", "reference_number", "carrier_type", "notes", "notes_v", "file_name", "known_kind", "reject_reason")
    keys = ["session_id"]
    ev = keyed_last(ev, keys, "event_seq", "_chunk", {"cur_hdr": "hdr", "cur_notes_seq": "notes_seq", "cur_file": "file_v"})
    default_hdr = F.struct(
        F.lit(default_customer).alias("customer"), F.lit("").alias("reference_number"), F.lit("SPD").alias("carrier_type")
    )
    ev = (
        ev.withColumn("cur_hdr", F.coalesce("cur_hdr", default_hdr))
        .withColumn("cur_file", F.col("cur_file")["v"])
        .withColumn("ref_blank", is_blank(F.col("cur_hdr")["reference_number"]))
        .withColumn("closing", F.col("is_submit") & ~F.col("ref_blank"))
    )
    ev = keyed_count_before(ev, keys, "event_seq", "_chunk", "closing", "seg")
    # Every output below reads the replayed events; materialize them once.
    ev = reliable_checkpoint(ev.drop("_chunk"))

    applied = ev.where("fee_applied").select(
        "session_id", "seg", "event_seq", "event_time", "department", "dept_rank", "fee_type", "quantity"
    )
    seg_stats = applied.groupBy("session_id", "seg").agg(
        F.count(F.lit(1)).alias("n_seg_fees"),
        F.min(F.struct("event_seq", "event_time")).alias("first_fee"),
    )
    submits = ev.where("is_submit").select(
        "session_id", "event_seq", "event_time", "seg", "closing", "cur_hdr", "cur_notes_seq", "cur_file"
    )
    outcomes = (
        submits.join(seg_stats, ["session_id", "seg"], "left")
        .withColumn(
            "status",
            F.when(~F.col("closing"), F.lit("REFERENCE_REQUIRED"))
            .when(F.coalesce("n_seg_fees", F.lit(0)) > 0, F.lit("ACCEPTED"))
            .otherwise(F.lit("NO_FEES")),
        )
        .withColumn(
            "fee_count", F.when(F.col("status") == "ACCEPTED", F.col("n_seg_fees")).otherwise(F.lit(0)).cast("bigint")
        )
    )
    closed = ev.groupBy("session_id").agg(F.count(F.when(F.col("closing"), 1)).alias("_n_closed"))
    pending = (
        applied.join(closed, "session_id")
        .where(F.col("seg") == F.col("_n_closed"))
        .drop("_n_closed")
    )
    notes = draft_events.where(F.col("kind") == "set_notes").select(F.col("event_seq").alias("cur_notes_seq"), "notes")
    return DraftReplay(events=ev, fees=applied, outcomes=outcomes, pending=pending, notes=notes, default_customer=default_customer)


def draft_submit(r: DraftReplay) -> DataFrame:
    """session_id, event_seq, status, fee_count of every distinct submit event."""
    return r.outcomes.select("session_id", "event_seq", "status", "fee_count")


def draft_accumulate(r: DraftReplay) -> DataFrame:
    """Pending lines per session at the end of the log, numbered by event_seq."""
    numbered = chunked_row_number(r.pending, ["session_id"], [], "event_seq", "position")
    return numbered.select("session_id", "position", "event_seq", "department", "fee_type", "quantity")


def latest_fields(prepared: DataFrame, default_customer: str) -> DataFrame:
    """Header, notes and file per session after all events (partial aggregates only)."""
    def last_of(col):
        return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("event_seq").alias("o"), F.col(col).alias("v"))))

    agg = prepared.groupBy("session_id").agg(
        last_of("hdr").alias("_h"), last_of("notes_v").alias("_n"), last_of("file_v").alias("_f")
    )
    h = F.col("_h")["v"]
    return agg.select(
        "session_id",
        F.when(F.col("_h").isNull(), F.lit(default_customer)).otherwise(h["customer"]).alias("customer"),
        F.when(F.col("_h").isNull(), F.lit("")).otherwise(h["reference_number"]).alias("reference_number"),
        F.when(F.col("_h").isNull(), F.lit("SPD")).otherwise(h["carrier_type"]).alias("carrier_type"),
        F.coalesce(F.col("_n")["v"]["v"], F.lit("")).alias("notes"),
        F.col("_f")["v"]["v"].alias("file_name"),
    )


def draft_latest_fields(draft_events: DataFrame, customers: DataFrame, fees: DataFrame,
                        default_customer: str | None = None) -> DataFrame:
    if default_customer is None:
        default_customer = lowest_customer(customers)
    return latest_fields(_flags(draft_events, customers, fees), default_customer)  # repeats change no maximum


def draft_fee_listing(r: DraftReplay) -> DataFrame:
    """Three rows per session (one per department tab) with its pending fees in entry order."""
    tabs = F.array(*[F.lit(name) for name, _ in DEPARTMENT_TABS])
    grid = r.events.select("session_id").distinct().select("session_id", F.explode(tabs).alias("department"))
    lists = r.pending.groupBy("session_id", "department").agg(
        F.sort_array(F.collect_list(F.struct("event_seq", "fee_type", "quantity"))).alias("_l")
    )
    fee_t = "array<struct<fee_type:string,quantity:bigint>>"
    fees_col = F.coalesce(
        F.transform(F.col("_l"), lambda x: F.struct(x["fee_type"].alias("fee_type"), x["quantity"].alias("quantity"))),
        F.array().cast(fee_t),
    )
    return grid.join(lists, ["session_id", "department"], "left").select(
        "session_id", "department", fees_col.alias("fees"), F.size(fees_col).cast("int").alias("n_fees")
    )


def draft_event_rejections(draft_events: DataFrame, customers: DataFrame, fees: DataFrame) -> DataFrame:
    """Events that change nothing: repeats, unknown kinds, invalid headers and fees."""
    dups = (
        draft_events.groupBy("event_seq")
        .agg(F.count(F.lit(1)).alias("_rows"), F.first("session_id").alias("session_id"), F.first("kind").alias("kind"))
        .where(F.col("_rows") > 1)
        .select("event_seq", "session_id", "kind", F.lit("DUPLICATE").alias("reason"), (F.col("_rows") - 1).alias("n"))
    )
    ev = flag_events(draft_events.withColumns({c: F.lit(None).cast("string") for c in ("notes", "file_name")}), customers, fees)
    bad = ev.select(
        "event_seq", "session_id", "kind", F.col("reject_reason").alias("reason"), F.lit(1).cast("bigint").alias("n")
    ).where(F.col("reason").isNotNull())
    return dups.unionByName(bad)


def orders_from_drafts(r: DraftReplay, base: int = 0) -> DataFrame:
    """Accepted submits as orders: header fields, submitted_at and consecutive ids after ``base``."""
    from dockledger.operators.intake import number_orders

    acc = r.outcomes.where(F.col("status") == "ACCEPTED").select(
        "session_id",
        "seg",
        F.col("event_seq").alias("submission_id"),
        truncate_to_seconds(F.col("event_time")).alias("submitted_at"),
        F.col("cur_hdr")["customer"].alias("customer"),
        F.col("cur_hdr")["reference_number"].alias("reference_number"),
        F.col("cur_hdr")["carrier_type"].alias("carrier_type"),
        "cur_notes_seq",
        F.col("cur_file").alias("file_name"),
    )
    orders = number_orders(acc, base)
    notes = r.notes.join(orders.select("cur_notes_seq"), "cur_notes_seq", "left_semi").distinct()
    return orders.join(notes, "cur_notes_seq", "left").drop("cur_notes_seq")


def draft_ledger_rows(r: DraftReplay, base: int = 0) -> DataFrame:
    """One ledger row per line of every accepted submit."""
    orders = orders_from_drafts(r, base)
    lines = r.fees.select("session_id", "seg", F.col("event_seq").alias("fee_seq"), "department", "dept_rank",
                          "fee_type", "quantity")
    # An accepted submit closes its segment, so an order's lines are its segment's fees.
    numbered, offsets, chunk_keys = chunk_numbers(lines, ["session_id", "seg"], ["dept_rank"], "fee_seq", "line_no")
    return (
        apply_chunk_offsets(numbered, offsets.join(orders, ["session_id", "seg"]), chunk_keys, "line_no")
        .select(
            "submitted_at",
            "work_order_id",
            "reference_number",
            "department",
            "customer",
            "carrier_type",
            "fee_type",
            "quantity",
            F.coalesce("notes", F.lit("")).alias("notes"),
            attachment_path(F.col("submitted_at"), F.col("file_name")).alias("file_link"),
            "wo_number",
            "line_no",
            "submission_id",
        )
    )


def session_funnel(r: DraftReplay) -> DataFrame:
    """Per session: events, applied fees, submit outcomes, pending lines and time span."""
    base = r.events.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("fee_applied"), 1)).alias("n_fees_added"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    outs = r.outcomes.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_submits"),
        F.count(F.when(F.col("status") == "ACCEPTED", 1)).alias("n_accepted"),
        F.count(F.when(F.col("status") == "REFERENCE_REQUIRED", 1)).alias("n_reference_required"),
        F.count(F.when(F.col("status") == "NO_FEES", 1)).alias("n_no_fees"),
    )
    pend = r.pending.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_pending"))
    z = F.lit(0).cast("bigint")
    return (
        base.join(outs, "session_id", "left")
        .join(pend, "session_id", "left")
        .select(
            "session_id",
            "n_events",
            "n_fees_added",
            F.coalesce("n_submits", z).alias("n_submits"),
            F.coalesce("n_accepted", z).alias("n_accepted"),
            F.coalesce("n_reference_required", z).alias("n_reference_required"),
            F.coalesce("n_no_fees", z).alias("n_no_fees"),
            F.coalesce("n_pending", z).alias("n_pending"),
            "first_event",
            "last_event",
        )
    )


def abandoned_drafts(r: DraftReplay) -> DataFrame:
    """Sessions ending with pending fees: their count, quantity, last event and reference state."""
    pend = r.pending.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_pending"), F.sum("quantity").alias("total_quantity")
    )
    last = r.events.groupBy("session_id").agg(
        F.max("event_time").alias("last_event_time"),
        F.max(F.struct(F.col("event_seq"), F.col("ref_blank"))).alias("_last"),
    )
    return pend.join(last, "session_id").select(
        "session_id", "n_pending", "total_quantity", "last_event_time", F.col("_last")["ref_blank"].alias("reference_blank")
    )


def draft_time_to_submit(r: DraftReplay) -> DataFrame:
    """For each accepted submit: first pending fee, seconds from it to the submit, line count."""
    acc = r.outcomes.where(F.col("status") == "ACCEPTED")
    return acc.select(
        F.col("event_seq").alias("submission_id"),
        "session_id",
        F.col("first_fee")["event_seq"].alias("first_fee_seq"),
        F.expr("CAST(CAST(CAST(event_time - first_fee.event_time AS INTERVAL SECOND) AS DECIMAL(18, 6)) AS DOUBLE)").alias("seconds"),
        F.col("fee_count").alias("n_lines"),
    )


def stream_state_from_replay(r: DraftReplay) -> DataFrame:
    """The per-session state a stream keeps, computed in batch (for checking the stream)."""
    fields = latest_fields(r.events.withColumn("notes_v", F.lit(None).cast("struct<v:string>")), r.default_customer)
    last = r.events.groupBy("session_id").agg(F.max("event_seq").alias("last_seq"))
    outs = r.outcomes.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_submits"), F.count(F.when(F.col("status") == "ACCEPTED", 1)).alias("n_accepted")
    )
    pend = r.pending.groupBy("session_id").agg(F.count(F.lit(1)).alias("n_pending"))
    z = F.lit(0).cast("bigint")
    return (
        last.join(fields, "session_id")
        .join(outs, "session_id", "left")
        .join(pend, "session_id", "left")
        .select(
            "session_id",
            F.coalesce("n_pending", z).alias("n_pending"),
            "customer",
            "reference_number",
            "last_seq",
            F.coalesce("n_submits", z).alias("n_submits"),
            F.coalesce("n_accepted", z).alias("n_accepted"),
        )
    )


def verdict_counts_by_day_of_submits(outcomes: DataFrame) -> DataFrame:
    """Submit outcomes per calendar day of the event and status."""
    return outcomes.groupBy(F.to_date("event_time").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n_submits"), F.sum("fee_count").cast("bigint").alias("n_lines")
    )


def fee_line_tag(draft_events: DataFrame) -> DataFrame:
    """Distinct add_fee events with the rank of the tab they were entered under (no catalog check)."""
    ev = draft_events.where(F.col("kind") == "add_fee").select(
        "session_id", "event_seq", "department", "fee_type", "quantity"
    ).distinct()
    depts = F.broadcast(department_tabs(draft_events.sparkSession))
    return ev.join(depts, "department", "left").select(
        "session_id", "event_seq", "department", "dept_rank", "fee_type", "quantity"
    )
