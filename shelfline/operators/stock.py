"""Stock movements and reservations as bulk operators over request tables.

Where a single transaction would raise an error, these operators return the
request with a ``refusal_reason`` and apply none of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.operators import staging
from shelfline.operators.admission import admit

OPEN_STATUSES = ("held", "in_transit", "arrived")


def dedupe_stock(shelf_stock: DataFrame) -> DataFrame:
    return shelf_stock.dropDuplicates(["store_no", "item_no"])


def move_stock(shelf_stock: DataFrame, moves: DataFrame) -> DataFrame:
    """The stock after moves (store_no, item_no, quantity_change, reserved_change); a new pair starts from nothing."""
    pair = ["store_no", "item_no"]
    change = moves.groupBy(*pair).agg(F.sum("quantity_change").alias("_q"), F.sum("reserved_change").alias("_r"))
    now = dedupe_stock(shelf_stock).select(*pair, "in_store_quantity", "reserved_quantity")
    return now.join(change, pair, "full_outer").select(
        *pair, *[(F.coalesce(old, F.lit(0)) + F.coalesce(new, F.lit(0))).cast("long").alias(old)
                 for old, new in (("in_store_quantity", "_q"), ("reserved_quantity", "_r"))])


# ---------------------------------------------------------------- receipts


def price_receipts(requests: DataFrame, shelf_products: DataFrame) -> DataFrame:
    """Receipt requests (sale_no, store_no, items[], quantities[]) into priced lines numbered from 1.

    A receipt is refused as a whole - one row, null line number - when its
    lists are empty ('empty receipt') or of unequal length ('unequal lists'),
    or an item is not in the catalogue ('unknown item <item_no>', the first
    by position).
    """
    r = requests.select("sale_no", "store_no", "items", "quantities",
                        F.coalesce(F.size("items"), F.lit(0)).alias("_ni"),
                        F.coalesce(F.size("quantities"), F.lit(0)).alias("_nq"))
    shape = F.when(F.col("_ni") == 0, F.lit("empty receipt")).when(F.col("_ni") != F.col("_nq"),
                                                                   F.lit("unequal lists"))
    r = r.withColumn("_shape", shape)
    good = r.filter(F.col("_shape").isNull())
    lines = good.select("sale_no", F.posexplode(F.arrays_zip("items", "quantities")).alias("pos", "z")).select(
        "sale_no", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("z.items").alias("item_no"), F.col("z.quantities").cast("int").alias("quantity"))
    prices = shelf_products.select("item_no", F.col("shelf_price").alias("unit_price")).dropDuplicates(["item_no"])
    priced = lines.join(prices, "item_no", "left")
    unknown = priced.filter(F.col("unit_price").isNull()).groupBy("sale_no").agg(
        F.min_by("item_no", "line_no").alias("_bad"))
    refused_items = unknown.select("sale_no", F.concat(F.lit("unknown item "), F.coalesce("_bad", F.lit("")))
                                   .alias("refusal_reason"))
    refused_shape = r.filter(F.col("_shape").isNotNull()).select("sale_no", F.col("_shape").alias("refusal_reason"))
    refused = refused_shape.unionByName(refused_items)
    accepted = priced.join(refused.select("sale_no"), "sale_no", "left_anti").select(
        "sale_no", "line_no", "item_no", "quantity", "unit_price",
        F.lit(None).cast("string").alias("refusal_reason"))
    refused_rows = refused.select(
        "sale_no", F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("item_no"),
        F.lit(None).cast("int").alias("quantity"), F.lit(None).cast("decimal(10,2)").alias("unit_price"),
        "refusal_reason")
    return accepted.unionByName(refused_rows)


def _on_shelf(shelf_stock: DataFrame) -> DataFrame:
    return dedupe_stock(shelf_stock).select("store_no", "item_no", F.col("in_store_quantity").cast("long").alias("qty"))


def decide_sales(shelf_stock: DataFrame, receipt_lines: DataFrame) -> DataFrame:
    """Accept or refuse receipts in (sold_at, sale_no) order per store, all or nothing per receipt.

    ``receipt_lines`` has sale_no, store_no, item_no, quantity, sold_at.
    """
    lines = receipt_lines.select("sale_no", "store_no", "item_no", F.col("quantity").cast("long").alias("qty"), "sold_at")
    decided = admit(lines, _on_shelf(shelf_stock), ["sale_no", "store_no"], ["sold_at", "sale_no"])
    return decided.select("sale_no", "store_no", F.col("granted").alias("accepted"),
                          F.when(~F.col("granted"), F.lit("insufficient stock")).alias("refusal_reason"))


# ---------------------------------------------------------------- deliveries


def expand_deliveries(delivery_lines: DataFrame) -> DataFrame:
    """Delivery lines with filled order numbers; repeated supplier orders refused as whole dockets."""
    staged = staging.stage_delivery_lines(delivery_lines, with_refusals=True)
    return staged.select("delivery_no", "line_no", "supplier_id", "supplier_order_no", "item_no", "cartons",
                         "refusal_reason")


def supply_to_store_no(store_code_map: DataFrame) -> DataFrame:
    """SUPPLY location code -> till-system store number, through the warehouse store code."""
    x = store_code_map
    supply = x.filter(F.col("source_system") == "SUPPLY").select(
        F.col("source_code").alias("location_code"), "store_code").dropDuplicates(["location_code"])
    till = x.filter(F.col("source_system") == "STORE").groupBy("store_code").agg(
        F.min("source_code").alias("store_no"))
    return supply.join(till, "store_code", "inner").select("location_code", "store_no")


def apply_deliveries(shelf_stock: DataFrame, delivery_lines: DataFrame, store_code_map: DataFrame) -> DataFrame:
    """New stock snapshot: delivered cartons x pack size added at the receiving store, creating missing rows."""
    staged = staging.stage_delivery_lines(delivery_lines)
    good = staged.filter((F.col("cartons") > 0) & (F.col("units_per_carton") > 0))
    loc = supply_to_store_no(store_code_map)
    added = good.join(loc, "location_code", "inner").groupBy("store_no", "item_no").agg(
        F.sum(F.col("cartons").cast("long") * F.col("units_per_carton")).alias("quantity_change"), F.lit(0).alias("reserved_change"))
    return move_stock(shelf_stock, added)


def shelf_totals(shelf_stock: DataFrame) -> DataFrame:
    """Shelf units per item over all stores; reserved units never count."""
    return dedupe_stock(shelf_stock).groupBy("item_no").agg(
        F.sum("in_store_quantity").cast("long").alias("total_in_store"))


# ---------------------------------------------------------------- reservations


def decide_reservations(shelf_stock: DataFrame, allocations: DataFrame) -> DataFrame:
    """Reserve allocated lines or refuse them, one at a time in (attempted_at, attempt_no, item_no) order.

    ``allocations`` has attempt_no, item_no, quantity, attempted_at and
    source_store_no (null when its store is unknown).
    """
    lines = allocations.select("attempt_no", "item_no", F.col("quantity").cast("long").alias("qty"),
                               "attempted_at", F.col("source_store_no").alias("store_no"))
    decided = admit(lines.filter("store_no is not null"), _on_shelf(shelf_stock), ["attempt_no", "item_no", "store_no"],
                    ["attempted_at", "attempt_no"])
    return decided.select(
        "attempt_no", "item_no", F.col("store_no").alias("source_store_no"), F.col("granted").alias("reserved"),
        F.when(~F.col("granted"), F.lit("insufficient stock")).alias("refusal_reason")
    ).unionByName(lines.filter("store_no is null").select(
        "attempt_no", "item_no", F.lit(None).cast("string").alias("source_store_no"),
        F.lit(False).alias("reserved"), F.lit("unknown store").alias("refusal_reason")))


def held_reservations(decisions: DataFrame, allocations: DataFrame) -> DataFrame:
    """The 'held' reservation rows created for reserved lines."""
    return decisions.filter("reserved").join(
        allocations.select("attempt_no", "item_no", "quantity", "attempted_at", "pickup_store_no"),
        ["attempt_no", "item_no"], "inner").select(
        "attempt_no", "item_no", F.col("source_store_no").alias("store_no"), "pickup_store_no", "quantity",
        F.lit("held").alias("status"), F.col("attempted_at").alias("reserved_at"))


# ---------------------------------------------------------------- order lifecycle


def _requested(reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """Reservations of requested orders, with the request time as ``at``."""
    req = requests.select("web_order_ref", F.col("at")).dropDuplicates(["web_order_ref"])
    return reservations.join(req, "web_order_ref", "inner")


def dispatch_transfers(reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """Held lines away from the pickup store go in transit; no such line is a no-op."""
    r = _requested(reservations, requests)
    moving = r.filter((F.col("status") == "held") & (F.col("store_no") != F.col("pickup_store_no")))
    return moving.select(
        "reservation_no", F.lit("in_transit").alias("new_status"), F.col("at").alias("dispatched_at"), "store_no",
        F.lit(0).alias("quantity_change"), (-F.col("quantity")).cast("int").alias("reserved_change"))


def receive_transfers(reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """In-transit lines arrive at the pickup store."""
    r = _requested(reservations, requests)
    arriving = r.filter(F.col("status") == "in_transit")
    return arriving.select(
        "reservation_no", F.lit("arrived").alias("new_status"), F.col("at").alias("arrived_at"),
        F.col("pickup_store_no").alias("store_no"), F.lit(0).alias("quantity_change"),
        F.col("quantity").cast("int").alias("reserved_change"))


def _order_flags(r: DataFrame) -> DataFrame:
    st = F.col("status")
    is_open = st.isin(*OPEN_STATUSES)
    return r.groupBy("web_order_ref").agg(
        F.count_if(is_open).alias("open_lines"),
        F.count_if(st == "in_transit").alias("in_transit_lines"),
        F.count_if((st == "held") & (F.col("store_no") != F.col("pickup_store_no"))).alias("away_lines"),
        F.count_if(st.isin("held", "arrived")).alias("cancellable_lines"),
        F.sum(F.when(is_open, F.col("quantity")).otherwise(0)).alias("open_units"),
    )


def collect_orders(reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """Close whole orders at collection; refuse orders with a line not yet at the pickup store."""
    flags = _order_flags(_requested(reservations, requests))
    refusal = F.when((F.col("in_transit_lines") > 0) | (F.col("away_lines") > 0), F.lit("not ready")) \
        .when(F.col("open_lines") == 0, F.lit("nothing to collect"))
    out = flags.withColumn("refusal_reason", refusal)
    ok = F.col("refusal_reason").isNull()
    return out.select(
        "web_order_ref", ok.alias("accepted"), "refusal_reason",
        F.when(ok, F.col("open_lines")).otherwise(0).cast("long").alias("lines_closed"),
        F.when(ok, F.col("open_units")).otherwise(0).cast("long").alias("units"))


def cancel_orders(reservations: DataFrame, requests: DataFrame) -> DataFrame:
    """Cancel whole orders, each open line's units going back on the shelf where the line now is."""
    r = _requested(reservations, requests)
    flags = _order_flags(r).withColumn(
        "refusal_reason",
        F.when(F.col("in_transit_lines") > 0, F.lit("in transit"))
        .when(F.col("cancellable_lines") == 0, F.lit("nothing to cancel")))
    refused = flags.filter(F.col("refusal_reason").isNotNull()).select(
        "web_order_ref", F.lit(None).cast("long").alias("reservation_no"), F.lit(None).cast("string").alias("store_no"),
        F.lit(None).cast("int").alias("quantity_change"), F.lit(None).cast("int").alias("reserved_change"),
        "refusal_reason")
    ok_orders = flags.filter(F.col("refusal_reason").isNull()).select("web_order_ref")
    lines = r.join(ok_orders, "web_order_ref", "left_semi").filter(F.col("status").isin("held", "arrived"))
    accepted = lines.select(
        "web_order_ref", "reservation_no",
        F.when(F.col("status") == "arrived", F.col("pickup_store_no")).otherwise(F.col("store_no")).alias("store_no"),
        F.col("quantity").cast("int").alias("quantity_change"), (-F.col("quantity")).cast("int").alias("reserved_change"),
        F.lit(None).cast("string").alias("refusal_reason"))
    return accepted.unionByName(refused)


def overdue_orders(reservations: DataFrame, as_of: Column, days: int = 3) -> DataFrame:
    """Orders whose open lines are all ready for collection, and were so for more than ``days`` (elapsed)."""
    st = F.col("status")
    open_lines = reservations.filter(st.isin(*OPEN_STATUSES))
    ready = (st == "arrived") | ((st == "held") & (F.col("store_no") == F.col("pickup_store_no")))
    ready_time = F.when(st == "arrived", F.col("arrived_at")).otherwise(F.col("reserved_at"))
    per = open_lines.groupBy("web_order_ref").agg(
        F.min(ready.cast("int")).alias("_all_ready"), F.max(ready_time).alias("ready_since"),
        F.count(F.lit(1)).alias("lines"))
    limit = F.lit(days * 24 * 3_600_000_000)
    due = per.filter((F.col("_all_ready") == 1)
                     & ((F.unix_micros(as_of) - F.unix_micros(F.col("ready_since"))) > limit))
    return due.select("web_order_ref", "ready_since", F.col("lines").cast("long"),
                      F.lit(f"Not collected within {days} days").alias("reason"))


def update_reservations(reservations: DataFrame, changes: DataFrame, reason: str | None = None) -> DataFrame:
    """All reservations after changes (reservation_no, new_status, at); ``reason`` is noted on cancelled ones."""
    to = F.col("_to")
    times = {"dispatched_at": ("in_transit",), "arrived_at": ("arrived",), "closed_at": ("collected", "cancelled")}
    joined = reservations.join(changes.select("reservation_no", F.col("new_status").alias("_to"), F.col("at").alias("_at")),
                               "reservation_no", "left")
    new = {"status": F.coalesce(to, "status"), "cancel_reason": F.when(to == "cancelled", F.lit(reason)).otherwise(F.col("cancel_reason")),
           **{name: F.when(to.isin(*states), F.col("_at")).otherwise(F.col(name)) for name, states in times.items()}}
    return joined.withColumns(new).select(reservations.columns)
