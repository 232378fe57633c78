"""Checks before invoicing: double charges, late additions, unusual quantities and order ids that are no good.

Lines are summed up before they are shuffled, so a customer or fee that holds a large share of them
does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockledger.config import saved, small
from dockledger.functions.ids import format_work_order_id
from dockledger.functions.text import py_strip
from dockledger.operators.intake import max_work_order_number
from dockledger.operators.ordering import ordered_positions

ORDER_KEYS = ["wo_number", "work_order_id", "reference_number", "customer", "carrier_type", "notes", "file_link"]


def double_billed_fees(ledger: DataFrame) -> DataFrame:
    """Fees charged on several work orders of one customer and reference number.

    The earliest order is taken as the rightful one; ``repeat_quantity`` is what the others add.  Spaces
    around a reference number do not matter, and blank ones are left out.
    """
    keys = ["customer", "reference_number", "department", "fee_type"]
    lines = ledger.withColumn("reference_number", py_strip(F.col("reference_number"))).where("reference_number != '' AND work_order_id IS NOT NULL")
    orders = lines.groupBy(*keys, "work_order_id").agg(F.min("submitted_at").alias("first_at"), F.sum("quantity").alias("quantity"))
    fees = orders.groupBy(*keys).agg(
        F.count("*").alias("n_orders"),
        F.sort_array(F.collect_list("work_order_id")).alias("work_order_ids"),
        F.sum("quantity").alias("total_quantity"),
        F.min(F.struct("first_at", "work_order_id", "quantity")).alias("first"),
    )
    return fees.where("n_orders > 1").select(*keys, "n_orders", "work_order_ids", "total_quantity",
                                             (F.col("total_quantity") - F.col("first.quantity")).alias("repeat_quantity"))


def late_billing_adjustments(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """What ``new_rows`` add to the months that ``ledger`` covers, beside what was invoiced for them."""
    keys = ["customer", "month", "department", "fee_type"]
    month = F.trunc("submitted_at", "month")
    invoiced_until = ledger.agg(F.max(month)).first()[0]
    added = (new_rows.withColumn("month", month).where(F.col("month") <= F.lit(invoiced_until).cast("date"))
             .groupBy(*keys).agg(F.count("*").alias("added_lines"), F.sum("quantity").alias("added_quantity")))
    invoiced = ledger.withColumn("month", month).groupBy(*keys).agg(F.sum("quantity").alias("invoiced_quantity"))
    return (added.join(invoiced, keys, "left").fillna(0, ["invoiced_quantity"])
            .withColumn("corrected_quantity", F.col("invoiced_quantity") + F.col("added_quantity")))


def unusual_quantities(ledger: DataFrame, new_rows: DataFrame, factor: int = 1000) -> DataFrame:
    """Rows of ``new_rows`` with at least ``factor`` times the median quantity of their fee in ``ledger``.

    ``ledger`` includes the new rows.  The median is the lower one, which always occurs.
    """
    fee = ["department", "fee_type"]
    counts = saved(ledger.where("quantity >= 1").groupBy(*fee, "quantity").agg(F.count("*").alias("n")), "quantity-counts")
    up_to = Window.partitionBy(*fee).orderBy("quantity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.groupBy(*fee).agg(F.sum("n").alias("total"))
    medians = (counts.withColumn("up_to", F.sum("n").over(up_to)).join(small(totals), fee)
               .where("2 * up_to >= total AND 2 * (up_to - n) < total").select(*fee, F.col("quantity").alias("usual_quantity")))
    return (new_rows.join(small(medians), fee)
            .where(F.expr(f"quantity div {int(factor)}") >= F.col("usual_quantity"))  # a product could overflow
            .select("submission_id", "line_no", "work_order_id", "customer", *fee, "quantity", "usual_quantity"))


def likely_missing_fees(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """For each order of ``new_rows``, the absent fee that most often accompanies one of its fees.

    ``ledger`` includes the new rows.  ``share`` is the part of the orders with the present fee that also have the missing one.
    The counts of fee pairs are as many as the square of the fees in use, whatever the number of orders.
    """
    fee = F.struct("department", "fee_type")

    def fees_of(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.collect_set(fee).alias("fees"))

    sets = fees_of(ledger.where("wo_number IS NOT NULL"), "wo_number").groupBy(F.array_sort("fees").alias("fees")).agg(F.count("*").alias("n"))
    pairs = saved(sets.select("n", "fees", F.explode("fees").alias("present")).select("n", "present", F.explode("fees").alias("other"))
                  .groupBy("present", "other").agg(F.sum("n").alias("n")), "fee-pairs")
    totals = pairs.where("present = other").select("present", F.col("n").alias("total"))
    # The other fees of each fee, the most frequent first and equal ones by name.
    company = pairs.where("present != other").join(small(totals), "present").groupBy("present").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("n") / F.col("total")).alias("rank"), F.col("other").alias("missing")))).alias("company"))
    orders = fees_of(new_rows, "work_order_id", "submission_id", "customer")
    each = orders.select("*", F.explode("fees").alias("present")).join(small(company), "present")
    # An order has ``size(fees) - 1`` other fees, so one of the first ``size(fees)`` in a longer company is missing.
    likely = F.slice("company", F.lit(1), F.size("fees"))
    best = F.get(F.filter(likely, lambda c: ~F.array_contains("fees", c["missing"])), F.lit(0))
    found = (each.withColumn("best", best).where("best IS NOT NULL").groupBy("work_order_id", "submission_id", "customer")
             .agg(F.min(F.struct("best.rank", "best.missing", "present")).alias("best")))
    return found.select("work_order_id", "submission_id", "customer", F.col("best.missing.department").alias("missing_department"),
                        F.col("best.missing.fee_type").alias("missing_fee"), F.col("best.present.department").alias("present_department"),
                        F.col("best.present.fee_type").alias("present_fee"), (-F.col("best.rank")).alias("share"))


def repair_order_ids(ledger: DataFrame) -> DataFrame:
    """``ledger`` with a number of its own for each order, the id before as ``old_id``, and ``renumbered``.

    An order is all rows alike in ``ORDER_KEYS``.  The earliest order of a number keeps it.  The others,
    and those without a number, continue after the largest one.
    """
    by_age = ["first_at", "reference_number", "customer", "carrier_type", "notes", "file_link", "work_order_id", "wo_number"]
    orders = saved(ledger.groupBy(*ORDER_KEYS).agg(F.min("submitted_at").alias("first_at")), "orders").withColumn("order", F.struct(*by_age))
    shared = orders.where("wo_number IS NOT NULL").groupBy("wo_number").agg(F.min("order").alias("keeps"), F.count("*").alias("n")).where("n > 1")
    wrong = (orders.join(small(shared), "wo_number", "left")
             .where(F.col("wo_number").isNull() | (F.col("n").isNotNull() & ~F.col("order").eqNullSafe(F.col("keeps")))).select(*ORDER_KEYS, "first_at"))
    numbered = ordered_positions(wrong, by_age, pos_col="rank")
    new = small(numbered.select(*[F.col(c).alias(f"of_{c}") for c in ORDER_KEYS], (F.col("rank") + max_work_order_number(ledger)).alias("new_number")))
    same_order = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ORDER_KEYS]
    renumbered = F.col("new_number").isNotNull()
    return ledger.join(new, same_order, "left").select(
        F.col("work_order_id").alias("old_id"), renumbered.alias("renumbered"),
        *[{"work_order_id": F.when(renumbered, format_work_order_id(F.col("new_number"))).otherwise(F.col(c)).alias(c),
           "wo_number": F.coalesce("new_number", "wo_number").alias(c)}.get(c, F.col(c)) for c in ledger.columns])
