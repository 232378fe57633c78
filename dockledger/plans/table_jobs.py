"""Every job as a function of (spark, data_dir).

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
(ledger batches, attachments, workbooks, stream sinks) write into a new folder
under the session's shared checkpoint folder and return what they wrote, read
back.  Each function returns a DataFrame; nothing is collected except
one-row scalars such as an id base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockledger.config import saved, work_dir
from dockledger.functions import stamps
from dockledger.functions.stamps import file_stamp, ledger_stamp, truncate_to_seconds
from dockledger.operators import approx, billing, checks, corrections, drafts, lines, outcomes, quality, reports
from dockledger.operators.intake import judge_submissions
from dockledger.operators.intake import submit_work_orders as _submit
from dockledger.plans import intake_jobs
from dockledger.schemas import LEDGER_COLUMNS, LEDGER_ROW
from dockledger.sources import archives, catalogs
from dockledger.sources import attachments as att
from dockledger.sources import workbooks as wb
from dockledger.sources.ledger_store import LedgerStore
from dockledger.sources.tables import IntakeTables, read_table, stream_table
from dockledger.streaming import jobs as streams

# Default parameters of the lookup jobs.
DEFAULT_WORK_ORDER_ID = "WO-000042"
DEFAULT_REFERENCE = "po-1001"


def _t(spark, d, name):
    return read_table(spark, d, name)


def _intake(spark, d, with_ledger=True) -> IntakeTables:
    return IntakeTables.load(spark, d, with_ledger=with_ledger)


# ---- catalogs and scalar checks -------------------------------------------------------------


def customer_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The allowed customer codes."""
    return catalogs.customer_catalog(_t(spark, d, "customer_catalog"))


def fee_catalog(spark: SparkSession, d: str) -> DataFrame:
    """The allowed (department, fee) pairs with the department's rank."""
    return catalogs.fee_catalog(_t(spark, d, "fee_catalog"))


def master_fee_list(spark: SparkSession, d: str) -> DataFrame:
    """Every fee label once, with the departments offering it."""
    return catalogs.master_fee_list(_t(spark, d, "fee_catalog"))


def reference_required(spark: SparkSession, d: str) -> DataFrame:
    """Flag blank reference numbers by Python's str.strip rule."""
    return checks.reference_required(_t(spark, d, "submissions"))


def quantity_check(spark: SparkSession, d: str) -> DataFrame:
    """Flag fee lines whose quantity is a whole number of at least one."""
    return checks.quantity_check(_t(spark, d, "fee_lines"))


def carrier_check(spark: SparkSession, d: str) -> DataFrame:
    """Flag submissions whose carrier is exactly SPD or LTL."""
    return checks.carrier_check(_t(spark, d, "submissions"))


def customer_check(spark: SparkSession, d: str) -> DataFrame:
    """Flag submissions whose customer is a catalog code."""
    return checks.customer_check(_t(spark, d, "submissions"), _t(spark, d, "customer_catalog"))


def department_fee_check(spark: SparkSession, d: str) -> DataFrame:
    """Flag fee lines whose fee is in their own department's list."""
    return checks.department_fee_check(_t(spark, d, "fee_lines"), _t(spark, d, "fee_catalog"))


def has_fees(spark: SparkSession, d: str) -> DataFrame:
    """Lines and valid lines per submission."""
    return checks.has_fees(_t(spark, d, "submissions"), _t(spark, d, "fee_lines"), _t(spark, d, "fee_catalog"))


def parse_work_order_id(spark: SparkSession, d: str) -> DataFrame:
    """The number in each stored work order id."""
    return quality.parse_work_order_ids(_t(spark, d, "ledger_entries"))


def format_work_order_id(spark: SparkSession, d: str) -> DataFrame:
    """Each stored work order number rendered as an id."""
    return quality.format_work_order_ids(_t(spark, d, "ledger_entries"))


def format_timestamp(spark: SparkSession, d: str) -> DataFrame:
    """Each submission's time as the ledger stamp and the file-name stamp."""
    s = checks.distinct_submissions(_t(spark, d, "submissions"), "submission_id", "submitted_at")
    ts = truncate_to_seconds(F.col("submitted_at"))
    return s.select("submission_id", ledger_stamp(ts).alias("ledger_stamp"), file_stamp(ts).alias("file_stamp"))


def attachment_path(spark: SparkSession, d: str) -> DataFrame:
    """Each submission's file link."""
    s = checks.distinct_submissions(_t(spark, d, "submissions"), "submission_id", "submitted_at", "file_name")
    return s.select("submission_id", stamps.attachment_path(F.col("submitted_at"), F.col("file_name")).alias("file_link"))


# ---- fee lines ----------------------------------------------------------------------------


def union_department_fees(spark: SparkSession, d: str) -> DataFrame:
    """The three departments' lines of each submission with their rank."""
    return lines.union_department_fees(_t(spark, d, "submissions"), _t(spark, d, "fee_lines"))


def line_numbering(spark: SparkSession, d: str) -> DataFrame:
    """Ledger line numbers of valid lines."""
    return lines.line_numbering(_t(spark, d, "submissions"), _t(spark, d, "fee_lines"), _t(spark, d, "fee_catalog"))


def rejected_fee_lines(spark: SparkSession, d: str) -> DataFrame:
    """Lines failing the catalog or quantity rule, with the reason."""
    return lines.rejected_fee_lines(_t(spark, d, "submissions"), _t(spark, d, "fee_lines"), _t(spark, d, "fee_catalog"))


def unsubmitted_fee_lines(spark: SparkSession, d: str) -> DataFrame:
    """Lines whose submission never arrived."""
    return lines.unsubmitted_fee_lines(_t(spark, d, "fee_lines"), _t(spark, d, "submissions"))


def line_rejections_by_fee(spark: SparkSession, d: str) -> DataFrame:
    """Rejected lines per entered department, fee text and reason."""
    return lines.line_rejections_by_fee(_t(spark, d, "submissions"), _t(spark, d, "fee_lines"), _t(spark, d, "fee_catalog"))


# ---- intake -------------------------------------------------------------------------------


def submission_verdicts(spark: SparkSession, d: str) -> DataFrame:
    """One status and message per submission; ids continue after the stored ledger."""
    t = _intake(spark, d)
    return _submit(t.submissions, t.fee_lines, t.customers, t.fees, ledger=t.ledger).verdicts


def ledger_rows(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows of accepted submissions, numbered as for an empty ledger."""
    t = _intake(spark, d, with_ledger=False)
    return _submit(t.submissions, t.fee_lines, t.customers, t.fees, base=0).rows


def assign_work_order_ids(spark: SparkSession, d: str) -> DataFrame:
    """Consecutive ids for accepted submissions after the stored ledger."""
    t = _intake(spark, d)
    return _submit(t.submissions, t.fee_lines, t.customers, t.fees, ledger=t.ledger).ids.select(
        "submission_id", "submitted_at", "wo_number", "work_order_id")


def next_work_order_id(spark: SparkSession, d: str) -> DataFrame:
    """The next id: largest stored number plus one."""
    return quality.next_work_order_id(_t(spark, d, "ledger_entries"))


def submit_work_orders(spark: SparkSession, d: str) -> DataFrame:
    """Full intake batch: writes verdicts, rejected lines, attachments and a new ledger batch.

    Returns the ledger rows the batch appended.
    """
    t = _intake(spark, d)
    w = work_dir(spark, "submit_work_orders")
    store = LedgerStore(spark, f"{w}/ledger", earlier=t.ledger)
    run = intake_jobs.run_intake(spark, t, store, f"{w}/outputs", attachments=_t(spark, d, "attachments"))
    return store.batch(run.batch_id).select(*[f.name for f in LEDGER_ROW.fields])


def ledger_append(spark: SparkSession, d: str) -> DataFrame:
    """Append the intake rows as a new batch; returns the rows written with their batch id."""
    t = _intake(spark, d)
    w = work_dir(spark, "ledger_append")
    store = LedgerStore(spark, f"{w}/ledger", earlier=t.ledger)
    bid = store.max_batch_id() + 1
    base = store.max_wo_number(before_batch=bid)
    rows = _submit(t.submissions, t.fee_lines, t.customers, t.fees, base=base).rows
    store.append(rows, bid, base, replace=False)
    return store.batch(bid).select(
        "batch_id", "work_order_id", "wo_number", "line_no", "submission_id", "submitted_at", "customer", "fee_type",
        "quantity",
    )


def ledger_union(spark: SparkSession, d: str) -> DataFrame:
    """Stored ledger plus the new batch's rows, by column name."""
    t = _intake(spark, d)
    bid = (t.ledger.agg(F.max("batch_id")).first()[0] or 0) + 1
    rows = _submit(t.submissions, t.fee_lines, t.customers, t.fees, ledger=t.ledger).rows
    return intake_jobs.ledger_union(t.ledger, rows, bid)


def ledger_scan(spark: SparkSession, d: str) -> DataFrame:
    """The whole stored ledger with its declared schema."""
    return _t(spark, d, "ledger_entries").select(*LEDGER_COLUMNS)


def ledger_init(spark: SparkSession, d: str) -> DataFrame:
    """Create an empty ledger folder on top of the stored ledger; returns the ledger, which is not copied."""
    w = work_dir(spark, "ledger_init")
    return LedgerStore(spark, f"{w}/ledger", earlier=_t(spark, d, "ledger_entries")).init().scan()


def incremental_intake(spark: SparkSession, d: str) -> DataFrame:
    """Month-by-month intake appended to one ledger; equals a single run."""
    t = _intake(spark, d)
    w = work_dir(spark, "incremental_intake")
    store = LedgerStore(spark, f"{w}/ledger", earlier=t.ledger)
    return intake_jobs.incremental_intake(spark, t, store, w)


def ledger_compaction(spark: SparkSession, d: str) -> DataFrame:
    """Store the ledger as one small append per batch, merge these into few files and return the whole ledger as read back."""
    store = LedgerStore(spark, f"{work_dir(spark, 'ledger_compaction')}/ledger")
    store.load(_t(spark, d, "ledger_entries"))
    store.compact()
    return store.scan()


def ledger_id_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Stored rows whose id gives no number; written apart from the ledger."""
    q = quality.ledger_id_quarantine(_t(spark, d, "ledger_entries"))
    w = work_dir(spark, "ledger_id_quarantine")
    q.write.mode("overwrite").parquet(f"{w}/quarantine")
    return spark.read.schema(q.schema).parquet(f"{w}/quarantine")


def verdict_counts_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Outcomes per submission day and status."""
    t = _intake(spark, d, with_ledger=False)
    return outcomes.verdict_counts_by_day(t.submissions, t.fee_lines, t.customers, t.fees)


def rejections_by_customer(spark: SparkSession, d: str) -> DataFrame:
    """Failed submissions per customer value and status."""
    t = _intake(spark, d, with_ledger=False)
    return outcomes.rejections_by_customer(t.submissions, t.fee_lines, t.customers, t.fees)


def unknown_customer_report(spark: SparkSession, d: str) -> DataFrame:
    """Customer values that are not catalog codes."""
    return quality.unknown_customer_report(_t(spark, d, "submissions"), _t(spark, d, "customer_catalog"))


def duplicate_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Submissions delivered more than once."""
    return quality.duplicate_submissions(_t(spark, d, "submissions"))


def late_submissions(spark: SparkSession, d: str) -> DataFrame:
    """Submissions stamped before an earlier id."""
    return quality.late_submissions(_t(spark, d, "submissions"))


# ---- attachments --------------------------------------------------------------------------


def _accepted(spark, d):
    t = _intake(spark, d)
    return _submit(t.submissions, t.fee_lines, t.customers, t.fees, ledger=t.ledger).accepted("file_name")


def attachment_store(spark: SparkSession, d: str) -> DataFrame:
    """Store accepted orders' file bytes under their link; returns what was stored, with SHA-256."""
    acc = _accepted(spark, d)
    ups = _t(spark, d, "attachments")
    w = work_dir(spark, "attachment_store")
    att.store_attachments(att.attachments_to_store(acc, ups), f"{w}/attachments")
    att.missing_attachments(acc, ups).write.mode("overwrite").parquet(f"{w}/missing")
    return att.stored_summary(att.read_stored(spark, f"{w}/attachments"))


def attachment_volume_by_month(spark: SparkSession, d: str) -> DataFrame:
    """Stored attachment files and bytes per month of the order."""
    acc = _accepted(spark, d)
    stored = att.files_to_store(acc, _t(spark, d, "attachments"))
    times = acc.select("submission_id", "submitted_at")
    return att.attachment_volume_by_month(stored.join(times, "submission_id"))


def attachment_dedup_report(spark: SparkSession, d: str) -> DataFrame:
    """Contents stored under more than one accepted order, by SHA-256, with the bytes one copy would save."""
    return att.shared_contents(att.files_to_store(_accepted(spark, d), _t(spark, d, "attachments")))


def missing_attachments(spark: SparkSession, d: str) -> DataFrame:
    """Accepted orders naming a file with no stored bytes."""
    return att.missing_attachments(_accepted(spark, d), _t(spark, d, "attachments"))


def orphan_attachments(spark: SparkSession, d: str) -> DataFrame:
    """Uploads belonging to no accepted, named order."""
    t = _intake(spark, d, with_ledger=False)
    from dockledger.operators.checks import judged_lines

    judged = judge_submissions(t.submissions, judged_lines(t.fee_lines, t.fees), t.customers, "file_name")
    return att.orphan_attachments(judged, _t(spark, d, "attachments"))


def invoice_document_archives(spark: SparkSession, d: str) -> DataFrame:
    """Accepted orders' files packed into zip archives per customer and month, as read back from them."""
    t, uploads = _intake(spark, d), _t(spark, d, "attachments")
    orders = _submit(t.submissions, t.fee_lines, t.customers, t.fees, ledger=t.ledger).accepted("customer", "file_name")
    named = orders.where("file_name != ''")
    plan = saved(archives.plan_archives(named, att.upload_facts(uploads).select("submission_id", "n_bytes")), "archive-plan")
    root = f"{work_dir(spark, 'invoice_document_archives')}/archives"
    archives.write_archives(plan, uploads, root)
    return plan.join(archives.read_archives(spark, root), ["archive_name", "entry_name"]).select(
        "submission_id", "work_order_id", "customer", "month", "n_bytes", "sha256", "archive_name", "entry_name")


# ---- checks before invoicing --------------------------------------------------------------


def _ledger_and_batch(spark, d):
    """The stored ledger and the rows of the new batch, judged and numbered once."""
    t = _intake(spark, d)
    return t.ledger, saved(_submit(t.submissions, t.fee_lines, t.customers, t.fees, ledger=t.ledger).rows, "new-batch")


def double_billed_fees(spark: SparkSession, d: str) -> DataFrame:
    """Fees charged on several work orders of one customer and reference number, in the ledger and the new batch."""
    ledger, new = _ledger_and_batch(spark, d)
    return billing.double_billed_fees(ledger.unionByName(new, allowMissingColumns=True))


def late_billing_adjustments(spark: SparkSession, d: str) -> DataFrame:
    """What the new batch adds to months that were invoiced from the stored ledger."""
    return billing.late_billing_adjustments(*_ledger_and_batch(spark, d))


def unusual_quantities(spark: SparkSession, d: str) -> DataFrame:
    """Lines of the new batch whose quantity is far above the usual one of their fee."""
    ledger, new = _ledger_and_batch(spark, d)
    return billing.unusual_quantities(ledger.unionByName(new, allowMissingColumns=True), new)


def likely_missing_fees(spark: SparkSession, d: str) -> DataFrame:
    """For each new order, the absent fee that most often accompanies its fees."""
    ledger, new = _ledger_and_batch(spark, d)
    return billing.likely_missing_fees(ledger.unionByName(new, allowMissingColumns=True), new)


def recoverable_fee_lines(spark: SparkSession, d: str) -> DataFrame:
    """Lines that intake rejected only for letter case or white space, with corrected values."""
    t = _intake(spark, d, with_ledger=False)
    return corrections.recoverable_fee_lines(t.submissions, t.fee_lines, t.customers, t.fees)


def ledger_id_repair(spark: SparkSession, d: str) -> DataFrame:
    """Store the ledger with a number of its own for each order; returns it with the ids before."""
    repaired = billing.repair_order_ids(_t(spark, d, "ledger_entries").select(*LEDGER_COLUMNS))
    path = f"{work_dir(spark, 'ledger_id_repair')}/ledger"
    repaired.hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


# ---- ledger reports -----------------------------------------------------------------------


def _ledger(spark, d):
    return _t(spark, d, "ledger_entries")


def customer_monthly_fee_quantities(spark: SparkSession, d: str) -> DataFrame:
    """Billing totals per customer, month, department and fee."""
    return reports.customer_monthly_fee_quantities(_ledger(spark, d))


def department_daily_volume(spark: SparkSession, d: str) -> DataFrame:
    """Orders, lines and units per day and department."""
    return reports.department_daily_volume(_ledger(spark, d))


def top_fees_by_department(spark: SparkSession, d: str) -> DataFrame:
    """The ten fees with most units per department."""
    return reports.top_fees_by_department(_ledger(spark, d))


def order_size_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Work orders per line count."""
    return reports.order_size_distribution(_ledger(spark, d))


def carrier_mix_by_customer(spark: SparkSession, d: str) -> DataFrame:
    """SPD and LTL orders per customer."""
    return reports.carrier_mix_by_customer(_ledger(spark, d))


def customer_activity(spark: SparkSession, d: str) -> DataFrame:
    """Each customer's ledger history."""
    return reports.customer_activity(_ledger(spark, d))


def customer_department_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Units per customer and department tab."""
    return reports.customer_department_matrix(_ledger(spark, d))


def shared_fee_usage(spark: SparkSession, d: str) -> DataFrame:
    """Ledger use of fees offered by several departments."""
    return reports.shared_fee_usage(_ledger(spark, d), _t(spark, d, "fee_catalog"))


def fee_catalog_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Use of every catalog fee, including unused ones."""
    return reports.fee_catalog_coverage(_ledger(spark, d), _t(spark, d, "fee_catalog"))


def work_order_lookup(spark: SparkSession, d: str, wo_id: str = DEFAULT_WORK_ORDER_ID) -> DataFrame:
    """All lines of one work order."""
    return reports.work_order_lookup(_ledger(spark, d), wo_id)


def reference_lookup(spark: SparkSession, d: str, ref: str = DEFAULT_REFERENCE) -> DataFrame:
    """Work orders filed under a reference, ignoring surrounding whitespace."""
    return reports.reference_lookup(_ledger(spark, d), ref)


def reused_reference_numbers(spark: SparkSession, d: str) -> DataFrame:
    """References carried by two or more work orders."""
    return reports.reused_reference_numbers(_ledger(spark, d))


def work_order_id_gaps(spark: SparkSession, d: str) -> DataFrame:
    """Missing runs of work order numbers."""
    return quality.work_order_id_gaps(_ledger(spark, d))


def ledger_integrity_check(spark: SparkSession, d: str) -> DataFrame:
    """Violations per ledger invariant."""
    return quality.ledger_integrity_check(_ledger(spark, d), _t(spark, d, "customer_catalog"), _t(spark, d, "fee_catalog"))


def approx_distinct_references_by_customer(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct references per customer and month."""
    return approx.approx_distinct_references_by_customer(_t(spark, d, "submissions"))


def approx_quantity_quantiles_by_fee(spark: SparkSession, d: str) -> DataFrame:
    """Approximate quantity percentiles per department and fee."""
    return approx.approx_quantity_quantiles_by_fee(_ledger(spark, d))


def approx_daily_active_customers(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct customers per day."""
    return approx.approx_daily_active_customers(_ledger(spark, d))


# ---- drafts -------------------------------------------------------------------------------


def _replay(spark, d):
    return drafts.replay(_t(spark, d, "draft_events"), _t(spark, d, "customer_catalog"), _t(spark, d, "fee_catalog"))


def draft_submit(spark: SparkSession, d: str) -> DataFrame:
    """The outcome of every submit event."""
    return drafts.draft_submit(_replay(spark, d))


def draft_accumulate(spark: SparkSession, d: str) -> DataFrame:
    """Pending lines per session at the end of the log."""
    return drafts.draft_accumulate(_replay(spark, d))


def draft_latest_fields(spark: SparkSession, d: str) -> DataFrame:
    """Header, notes and file per session at the end of the log."""
    return drafts.draft_latest_fields(_t(spark, d, "draft_events"), _t(spark, d, "customer_catalog"),
                                      _t(spark, d, "fee_catalog"))


def draft_fee_listing(spark: SparkSession, d: str) -> DataFrame:
    """Pending fees per session and department tab."""
    return drafts.draft_fee_listing(_replay(spark, d))


def draft_event_rejections(spark: SparkSession, d: str) -> DataFrame:
    """Events that change nothing, with the reason."""
    return drafts.draft_event_rejections(_t(spark, d, "draft_events"), _t(spark, d, "customer_catalog"),
                                         _t(spark, d, "fee_catalog"))


def draft_event_replay(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows from the draft log; also writes verdicts and rejected events and appends the rows."""
    ev = _t(spark, d, "draft_events")
    cu, fe = _t(spark, d, "customer_catalog"), _t(spark, d, "fee_catalog")
    r = drafts.replay(ev, cu, fe)
    w = work_dir(spark, "draft_event_replay")
    drafts.draft_submit(r).write.mode("overwrite").parquet(f"{w}/verdicts")
    drafts.draft_event_rejections(ev, cu, fe).write.mode("overwrite").parquet(f"{w}/rejected_events")
    store = LedgerStore(spark, f"{w}/ledger")
    bid = store.max_batch_id() + 1
    store.append(drafts.draft_ledger_rows(r, base=store.max_wo_number(before_batch=bid)), bid)
    return store.batch(bid).select(*[f.name for f in LEDGER_ROW.fields])


def session_funnel(spark: SparkSession, d: str) -> DataFrame:
    """Per session: events, fees, submit outcomes and pending lines."""
    return drafts.session_funnel(_replay(spark, d))


def abandoned_drafts(spark: SparkSession, d: str) -> DataFrame:
    """Sessions ending with unsubmitted fees."""
    return drafts.abandoned_drafts(_replay(spark, d))


def draft_time_to_submit(spark: SparkSession, d: str) -> DataFrame:
    """Seconds from the first pending fee to the accepting submit."""
    return drafts.draft_time_to_submit(_replay(spark, d))


def fee_line_tag(spark: SparkSession, d: str) -> DataFrame:
    """add_fee events tagged with their tab's rank."""
    return drafts.fee_line_tag(_t(spark, d, "draft_events"))


def _run_draft_stream(spark, d, name, outputs):
    cu, fe = _t(spark, d, "customer_catalog"), _t(spark, d, "fee_catalog")
    w = work_dir(spark, name)
    store = LedgerStore(spark, f"{w}/ledger")
    q = streams.start_draft_stream(
        spark, stream_table(spark, d, "draft_events"), cu, fe, drafts.lowest_customer(cu), store, f"{w}/out",
        f"{w}/checkpoint", outputs=outputs,
    )
    q.awaitTermination()
    return store, f"{w}/out"


def stream_ledger_append(spark: SparkSession, d: str) -> DataFrame:
    """Ledger rows appended by the draft-event stream, with the micro-batch that wrote them."""
    store, _ = _run_draft_stream(spark, d, "stream_ledger_append", ("ledger", "submits", "late"))
    return store.scan().select(
        "submission_id", "line_no", "work_order_id", "wo_number", "customer", "department", "fee_type", "quantity",
        "submitted_at", "batch_id",
    )


def stream_open_drafts(spark: SparkSession, d: str) -> DataFrame:
    """Live state of every session kept by the stream."""
    _, out = _run_draft_stream(spark, d, "stream_open_drafts", ("states", "late"))
    return streams.open_drafts(spark, out)


def stream_verdict_counts(spark: SparkSession, d: str) -> DataFrame:
    """Submit outcomes per day and status counted by the stream."""
    _, out = _run_draft_stream(spark, d, "stream_verdict_counts", ("verdict_counts",))
    return streams.verdict_counts(spark, out)


# ---- workbooks ----------------------------------------------------------------------------


def _raw_workbooks(spark, d):
    """Every workbook parsed once and stored, as its rows and its faults are read apart."""
    return saved(wb.parse_workbooks(_t(spark, d, "ledger_workbooks")), "parsed-workbooks")


def workbook_import(spark: SparkSession, d: str) -> DataFrame:
    """Rows of every readable workbook; the quarantine is written beside them."""
    raw = _raw_workbooks(spark, d)
    rows, quarantine = wb.import_workbooks(raw)
    w = work_dir(spark, "workbook_import")
    rows.write.mode("overwrite").parquet(f"{w}/rows")
    quarantine.write.mode("overwrite").parquet(f"{w}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{w}/rows")


def workbook_quarantine(spark: SparkSession, d: str) -> DataFrame:
    """Unreadable workbook files and rows that cannot become ledger rows."""
    return wb.import_workbooks(_raw_workbooks(spark, d))[1]


def next_work_order_id_last_row(spark: SparkSession, d: str) -> DataFrame:
    """Per workbook, the next id by the last-row rule."""
    return wb.next_id_last_row(_raw_workbooks(spark, d))


def merged_workbooks(spark: SparkSession, d: str) -> DataFrame:
    """The orders of all workbooks, each kept once although copies of a workbook repeat it."""
    from dockledger.plans.migration import merge_workbooks

    return merge_workbooks(wb.import_workbooks(_raw_workbooks(spark, d))[0])


def workbook_export(spark: SparkSession, d: str) -> DataFrame:
    """Write the stored ledger as workbooks, one or more per customer."""
    books = wb.export_workbooks(_ledger(spark, d))
    w = work_dir(spark, "workbook_export")
    books.select("customer", "sheet_part", "n_rows", "file_name", "content").write.mode("overwrite").parquet(f"{w}/books")
    stored = spark.read.parquet(f"{w}/books")
    written = wb.write_workbook_files(stored, f"{w}/files")
    written.write.mode("overwrite").parquet(f"{w}/written")
    return stored.select("customer", "sheet_part", "n_rows", "file_name")


def workbook_round_trip(spark: SparkSession, d: str) -> DataFrame:
    """Export and re-import the ledger; per customer exported, read and equal row counts."""
    from dockledger.plans.migration import round_trip

    return round_trip(_ledger(spark, d))


def legacy_workbook_migration(spark: SparkSession, d: str) -> DataFrame:
    """Merge old workbooks' valid rows into the ledger under new global ids (one new batch)."""
    from dockledger.plans.migration import migrate_workbooks

    w = work_dir(spark, "legacy_workbook_migration")
    store = LedgerStore(spark, f"{w}/ledger", earlier=_ledger(spark, d))
    return migrate_workbooks(spark, _t(spark, d, "ledger_workbooks"), store, w)


def workbook_stream_import(spark: SparkSession, d: str) -> DataFrame:
    """Workbooks imported from a stream of arriving files, each file once."""
    w = work_dir(spark, "workbook_stream_import")
    q = streams.start_workbook_stream(spark, stream_table(spark, d, "ledger_workbooks"), f"{w}/out", f"{w}/checkpoint")
    q.awaitTermination()
    rows = streams.imported_rows(spark, f"{w}/out")
    return rows.select(
        "source_file", "source_row", "work_order_id", "wo_number", "submitted_at", "customer", "fee_type", "quantity"
    )

