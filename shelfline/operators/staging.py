"""Change capture: source feed rows into staging rows with idempotency references.

Each stager keeps one row per source line (re-sent copies collapse on the line
key) and gives it a ``source_ref``, the text key the warehouse loads at most
once. Values are copied as exported, untrimmed and with nulls kept, so that
validation can report exactly what a source sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.codes import lifecycle_stage


def reference(template: str, *columns: str) -> Column:
    """``template`` with the text of a column, or "null", for each ``{}``.

    Every staged row needs one, and ``format_string`` would read its format again for each.
    """
    first, *texts = template.split("{}")
    values = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in columns]
    return F.concat(F.lit(first), *[x for value, text in zip(values, texts, strict=True) for x in (value, F.lit(text))])


def first_rows(rows: DataFrame, key: list[str], *order: Column) -> DataFrame:
    """The first row of each ``key``.

    Nearly all keys have one row, which a window hands on as it is. An aggregate
    would copy each value of each row twice.
    """
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", place).filter("_place = 1").drop("_place")


def stage_sale_lines(till_lines: DataFrame) -> DataFrame:
    """Till receipt lines, one per (sale_no, line_no): ref ``STORE:receipt <sale> line <line>``.

    ``received_at`` is kept as the arrival time used for load order; copies of a
    line arrive together, and the earliest arrival is kept if they do not.

    Copies are few, so lines are dealt out before they are compared. Columns
    that a report doesn't read are not shuffled.
    """
    lines = first_rows(till_lines.repartition("sale_no", "line_no"), ["sale_no", "line_no"], F.col("received_at").asc_nulls_last())
    return lines.select(
        reference("STORE:receipt {} line {}", "sale_no", "line_no").alias("source_ref"), "sale_no", "line_no", "store_no", "item_no",
        "quantity", "sold_at", "till_no", "unit_price", "received_at")


def sale_lines_as_sent(till_lines: DataFrame) -> DataFrame:
    """Till receipt lines with their ``source_ref`` and all re-sent copies, for a load that keeps the first of each reference."""
    return till_lines.withColumn("source_ref", reference("STORE:receipt {} line {}", "sale_no", "line_no"))


def _docket_order_numbers(delivery_lines: DataFrame) -> DataFrame:
    """One row per delivery with its effective order number; a missing one becomes PO-<9000 + delivery_no>."""
    dockets = delivery_lines.groupBy("delivery_no").agg(
        F.min("supplier_id").alias("supplier_id"),
        F.min("supplier_order_no").alias("supplier_order_no"),
    )
    return dockets.withColumn(
        "order_no",
        F.coalesce(F.col("supplier_order_no"),
                   F.concat(F.lit("PO-"), (F.lit(9000) + F.col("delivery_no")).cast("string"))),
    )


def delivery_docket_decisions(delivery_lines: DataFrame) -> DataFrame:
    """Per delivery: its order number and whether an earlier delivery already used (supplier, order number).

    The check is an aggregate per (supplier, order number) - the smallest
    delivery_no wins - so it partitions on the order key and needs no
    ordering across the whole feed.
    """
    dockets = _docket_order_numbers(delivery_lines)
    first = dockets.groupBy("supplier_id", "order_no").agg(F.min("delivery_no").alias("first_delivery_no"))
    return dockets.join(first, ["supplier_id", "order_no"], "inner").select(
        "delivery_no", "supplier_id", "order_no",
        (F.col("delivery_no") != F.col("first_delivery_no")).alias("refused"),
    )


def stage_delivery_lines(delivery_lines: DataFrame, with_refusals: bool = False) -> DataFrame:
    """Supplier delivery lines with their docket's order number, freezing the pack size.

    ref ``SUPPLY:supplier <s> order <o> line <l>``. A delivery repeating an
    earlier (supplier, order number) is refused as a whole. With
    ``with_refusals`` the refused dockets are returned too, with a
    ``refusal_reason`` and a null line number.
    """
    lines = delivery_lines.groupBy("delivery_no", "line_no").agg(
        F.min_by(F.struct("location_code", "item_no", "cartons", "units_per_carton", "delivered_at_utc"),
                 F.col("received_at")).alias("r"),
        F.min("received_at").alias("received_at"),
    )
    decisions = delivery_docket_decisions(delivery_lines)
    joined = lines.join(decisions, "delivery_no", "inner")
    accepted = joined.filter(~F.col("refused")).select(
        reference("SUPPLY:supplier {} order {} line {}", "supplier_id", "order_no", "line_no").alias("source_ref"),
        "delivery_no", "line_no", "supplier_id",
        F.col("order_no").alias("supplier_order_no"),
        F.col("r.location_code").alias("location_code"), F.col("r.item_no").alias("item_no"),
        F.col("r.cartons").alias("cartons"), F.col("r.units_per_carton").alias("units_per_carton"),
        F.col("r.delivered_at_utc").alias("delivered_at_utc"),
        "received_at",
    )
    if not with_refusals:
        return accepted
    refused = decisions.filter(F.col("refused")).select(
        F.lit(None).cast("string").alias("source_ref"),
        "delivery_no", F.lit(None).cast("int").alias("line_no"), "supplier_id",
        F.col("order_no").alias("supplier_order_no"),
        F.lit(None).cast("string").alias("location_code"), F.lit(None).cast("string").alias("item_no"),
        F.lit(None).cast("int").alias("cartons"), F.lit(None).cast("int").alias("units_per_carton"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at_utc"),
        F.lit(None).cast("timestamp").alias("received_at"),
        F.format_string("duplicate supplier order %s %s", "supplier_id", "order_no").alias("refusal_reason"),
    )
    return accepted.withColumn("refusal_reason", F.lit(None).cast("string")).unionByName(refused)


def delivery_lines_as_sent(delivery_lines: DataFrame) -> DataFrame:
    """Accepted delivery lines as staged, but with all re-sent copies, for a load that keeps the first of each reference."""
    accepted = delivery_docket_decisions(delivery_lines).filter(~F.col("refused")).drop("refused")
    lines = delivery_lines.drop("supplier_id", "supplier_order_no").join(accepted, "delivery_no")
    return lines.select(
        reference("SUPPLY:supplier {} order {} line {}", "supplier_id", "order_no", "line_no").alias("source_ref"),
        "delivery_no", "line_no", "supplier_id", F.col("order_no").alias("supplier_order_no"), "location_code", "item_no", "cartons",
        "units_per_carton", "delivered_at_utc", "received_at")


def stage_reservation_changes(reservations: DataFrame) -> DataFrame:
    """One staged change per lifecycle status each reservation line has reached.

    'held' always (at reserved_at); 'in_transit' and 'arrived' when their times
    are set; 'collected' or 'cancelled' when that is the status (at closed_at,
    which may be missing). A change is booked at the store where it moved
    stock: the source store for held and in transit, the pickup store for
    arrived and collected, and for a cancellation the pickup store only if the
    line had arrived. The current row is enough because a line reaches each
    status once.
    """
    r = reservations
    def step(change_type: str, at_store, changed_at, reached):
        return F.struct(F.lit(change_type).alias("change_type"), at_store.alias("at_store"),
                        changed_at.alias("changed_at"), reached.alias("reached"))

    steps = F.array(
        step("held", F.col("store_no"), F.col("reserved_at"), F.lit(True)),
        step("in_transit", F.col("store_no"), F.col("dispatched_at"), F.col("dispatched_at").isNotNull()),
        step("arrived", F.col("pickup_store_no"), F.col("arrived_at"), F.col("arrived_at").isNotNull()),
        step("collected", F.col("pickup_store_no"), F.col("closed_at"),
             F.coalesce(F.col("status") == "collected", F.lit(False))),
        step("cancelled",
             F.when(F.col("arrived_at").isNotNull(), F.col("pickup_store_no")).otherwise(F.col("store_no")),
             F.col("closed_at"), F.coalesce(F.col("status") == "cancelled", F.lit(False))),
    )
    exploded = r.select(
        "reservation_no", "pickup_store_no", "item_no", "quantity", "web_order_ref", "web_line_no",
        F.explode(F.filter(steps, lambda s: s["reached"])).alias("s"),
    )
    return exploded.select(
        reference("STORE:order {} line {} {}", "web_order_ref", "web_line_no", "s.change_type").alias("source_ref"),
        "reservation_no",
        F.col("s.change_type").alias("change_type"),
        F.col("s.at_store").alias("store_no"),
        "pickup_store_no", "item_no", "quantity", "web_order_ref", "web_line_no",
        F.col("s.changed_at").alias("changed_at"),
        lifecycle_stage(F.col("s.change_type")).alias("stage"),
    )


def stage_checkout_items(checkout_lines: DataFrame) -> DataFrame:
    """Checkout attempt items with their attempt header, one per (attempt_no, item_no)."""
    items = checkout_lines.dropDuplicates(["attempt_no", "item_no"])
    return items.select(
        reference("ONLINE:checkout attempt {} item {}", "attempt_no", "item_no").alias("source_ref"),
        "attempt_no", "basket_id", "item_no", "quantity", "pickup_cp_code", "result", "attempted_at",
        "outcome", "customer_postcode", "website_qty_shown", "order_no", "source_cp_code",
    )


def stage_sync_lines(website_sync_lines: DataFrame) -> DataFrame:
    """Lines of finished website refreshes (status 'done'); unfinished refreshes wait."""
    done = website_sync_lines.filter(F.col("status") == "done").dropDuplicates(["sync_no", "item_no"])
    return done.select(
        reference("ONLINE:sync {} item {}", "sync_no", "item_no").alias("source_ref"),
        "sync_no", "run_at", "triggered_by", "item_no", "before_qty", "after_qty",
    )


def refresh_runs(website_sync_lines: DataFrame) -> DataFrame:
    """One row per refresh: sync_no, run_at, triggered_by, status."""
    return website_sync_lines.groupBy("sync_no").agg(
        F.min("run_at").alias("run_at"), F.min("triggered_by").alias("triggered_by"),
        F.min("status").alias("status"),
    )
