"""Reports over the ledger: stock, website accuracy, freshness, sales, open orders, reconciliation.

Every report is a pure function of DataFrames (the ledger, dimensions and
source tables) and aggregates before it joins. Orderings that the reports
need - "earlier", "latest", "since" - follow load order (arrival, event time,
lifecycle stage, source reference), never a materialised id, so they can run
on a lazily computed ledger as well as on the written one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.codes import ORDER_EVENT_TYPES
from shelfline.functions.timefns import DEFAULT_TZ, local_date, whole_minutes_between, whole_seconds_between
from shelfline.operators import dimensions as dims
from shelfline.operators import refresh
from shelfline.operators.etl import LOAD_ORDER

LOW_STOCK = 2


def load_order_struct() -> Column:
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


# ---------------------------------------------------------------- stock


def pair_balances(ledger: DataFrame) -> DataFrame:
    """Shelf and reserved balance, event count and last event time per store and product."""
    return ledger.groupBy("store_code", "product_code").agg(
        F.sum("quantity_change").cast("long").alias("in_store_quantity"),
        F.sum("reserved_change").cast("long").alias("reserved_quantity"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_ts").alias("last_event_at"),
    )


def current_stock_by_store(ledger: DataFrame, dim_store: DataFrame, dim_product: DataFrame,
                           low: int = LOW_STOCK) -> DataFrame:
    """Dense physical store x product grid of shelf, reserved and on-hand units.

    The ledger is aggregated to one row per pair first; the grid is the
    product dimension crossed with the physical
    stores, then left-joined to the balances.
    """
    balances = pair_balances(ledger)
    stores = dims.physical_stores(dim_store).select("store_code", "store_name")
    products = dim_product.select("product_code", "product_name", "category")
    grid = products.crossJoin(stores)
    joined = grid.join(balances, ["store_code", "product_code"], "left")
    shelf = F.coalesce(F.col("in_store_quantity"), F.lit(0)).cast("long")
    reserved = F.coalesce(F.col("reserved_quantity"), F.lit(0)).cast("long")
    return joined.select(
        "store_code", "store_name", "product_code", "product_name", "category",
        shelf.alias("in_store_quantity"), reserved.alias("reserved_quantity"),
        (shelf + reserved).alias("total_on_hand"),
        (shelf <= F.lit(low)).alias("low_stock"),
        "last_event_at",
    )


def shelf_totals_by_product(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("product_code").agg(F.sum("quantity_change").cast("long").alias("actual_in_store"))


def online_vs_actual(ledger: DataFrame, web_catalogue: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Website number against the ledger's shelf total per web product the warehouse knows."""
    totals = shelf_totals_by_product(ledger)
    web = web_catalogue.select(F.col("item_no").alias("product_code"), "available_quantity", "last_synced_at")
    known = web.join(dim_product.select("product_code", "product_name"), "product_code", "inner")
    j = known.join(totals, "product_code", "left")
    actual = F.coalesce(F.col("actual_in_store"), F.lit(0)).cast("long")
    gap = F.col("available_quantity").cast("long") - actual
    return j.select(
        "product_code", "product_name", F.col("available_quantity").alias("online_shown"),
        actual.alias("actual_in_store"), gap.alias("overstated_by"),
        F.when(gap > 0, F.lit("overstated - oversell risk"))
        .when(gap < 0, F.lit("understated - lost sales risk"))
        .otherwise(F.lit("matches")).alias("status"),
        F.col("last_synced_at").alias("synced_at"),
    )


# ---------------------------------------------------------------- refresh reports


class RefreshState:
    """Finished refreshes, the ledger placed in their windows and the derived change tables.

    Reports that need several of these tables give ``store``, which writes a
    table and returns it as written: then the ledger is computed once, for the
    sums of each window, and all tables are made from these.
    """

    def __init__(self, ledger: DataFrame, website_sync_lines: DataFrame, dim_product: DataFrame,
                 store: Callable[[DataFrame], DataFrame] | None = None):
        self.windows = refresh.done_refreshes(website_sync_lines)
        self.placed = refresh.assign_windows(ledger, self.windows)
        self.moves = refresh.window_moves(self.placed)
        counted = self.placed.withColumn("events", F.lit(1))
        if store is not None:
            counted = self.moves = store(self.moves)
        self.window_counts = refresh.sync_windows(self.windows, counted)
        self.store_changes = refresh.sync_store_changes(self.windows, self.moves)
        self.website_changes = refresh.sync_website_changes(website_sync_lines, dim_product)
        self.summary = refresh.sync_summary(self.windows, self.store_changes, self.website_changes)

    def runs(self) -> DataFrame:
        return refresh.sync_runs(self.windows, self.window_counts, self.summary)

    def all_changes(self) -> DataFrame:
        """Store and website changes in one shape: store_or_channel, product, measure, before, after."""
        s = self.store_changes.select(
            "sync_no", F.col("store_code").alias("store_or_channel"), "product_code", "measure",
            "before_qty", "after_qty", "changed")
        w = self.website_changes.select(
            "sync_no", F.col("store_code").alias("store_or_channel"), "product_code", "measure",
            F.col("before_qty").cast("long").alias("before_qty"), F.col("after_qty").cast("long").alias("after_qty"),
            "changed")
        return s.unionByName(w)

    def latest(self) -> DataFrame:
        """The latest finished refresh (one row)."""
        return self.windows.orderBy(F.col("run_at").desc(), F.col("sync_no").desc()).limit(1)


def last_sync_changes(state: RefreshState) -> DataFrame:
    latest = state.latest().join(state.window_counts.select("sync_no", "events"), "sync_no", "inner")
    changes = state.all_changes().filter("changed")
    return changes.join(F.broadcast(latest), "sync_no", "inner").select(
        "sync_no", "run_at", F.col("events").alias("events_processed"), "store_or_channel", "product_code",
        "measure", "before_qty", "after_qty", (F.col("after_qty") - F.col("before_qty")).alias("difference"),
    )


def refresh_history(state: RefreshState) -> DataFrame:
    web = state.website_changes.filter("changed").groupBy("sync_no").agg(
        F.count(F.lit(1)).alias("website_numbers_corrected"),
        F.count_if(F.col("before_qty") > F.col("after_qty")).alias("products_too_high"),
        F.count_if(F.col("before_qty") < F.col("after_qty")).alias("products_too_low"),
        F.sum(F.when(F.col("before_qty") > F.col("after_qty"), F.col("before_qty") - F.col("after_qty"))
              .otherwise(0)).alias("units_overstated"),
        F.sum(F.when(F.col("after_qty") > F.col("before_qty"), F.col("after_qty") - F.col("before_qty"))
              .otherwise(0)).alias("units_understated"),
    )
    base = state.window_counts.join(state.windows.select("sync_no", "run_at", "triggered_by"), "sync_no")
    j = base.join(web, "sync_no", "left")
    z = F.lit(0)
    return j.select(
        "sync_no", "run_at", "triggered_by",
        whole_seconds_between(F.col("window_start"), F.col("run_at")).alias("seconds_since_previous"),
        F.col("events").alias("stock_events_since_previous"),
        F.coalesce("website_numbers_corrected", z).cast("long").alias("website_numbers_corrected"),
        F.coalesce("products_too_high", z).cast("long").alias("products_too_high"),
        F.coalesce("products_too_low", z).cast("long").alias("products_too_low"),
        F.coalesce("units_overstated", z).cast("long").alias("units_overstated"),
        F.coalesce("units_understated", z).cast("long").alias("units_understated"),
    )


def online_staleness(state: RefreshState, ledger_placed: DataFrame, products_out_of_date: DataFrame,
                     rejected_rows: DataFrame, as_of: Column) -> DataFrame:
    """Exactly one row: latest finished refresh, its age, pending events by class, wrong products, rejects.

    Pending events are those after the last finished refresh; the counts are
    one conditional aggregate over the ledger. No scheduler record is kept,
    so the schedule status is 'never started'.
    """
    n = state.windows.agg(F.count(F.lit(1)).alias("n"))
    pending = ledger_placed.crossJoin(F.broadcast(n)).filter(F.col("window_idx") > F.col("n")).agg(
        F.count(F.lit(1)).alias("pending_events"),
        F.count_if(F.col("event_type") == "store_sale").alias("pending_sales"),
        F.count_if(F.col("event_type") == "supplier_delivery").alias("pending_supplier_deliveries"),
        F.count_if(F.col("event_type").isin(*ORDER_EVENT_TYPES)).alias("pending_order_events"),
        F.count_if(F.col("event_type") == "checkout_blocked").alias("pending_checkout_blocks"),
    )
    base = state.windows.sparkSession.range(1).select(F.lit(1).alias("_k"))
    latest = state.latest().select(
        F.lit(1).alias("_k"), F.col("sync_no").alias("last_sync_no"), F.col("run_at").alias("last_sync_at"),
        F.col("triggered_by").alias("last_sync_trigger"))
    wrong = products_out_of_date.agg(F.count(F.lit(1)).alias("products_out_of_date")).withColumn("_k", F.lit(1))
    rej = rejected_rows.agg(F.count(F.lit(1)).alias("source_rows_not_loaded")).withColumn("_k", F.lit(1))
    pend = pending.withColumn("_k", F.lit(1))
    row = base.join(latest, "_k", "left").join(pend, "_k", "left").join(wrong, "_k", "left").join(rej, "_k", "left")
    return row.select(
        "last_sync_no", "last_sync_at", "last_sync_trigger",
        whole_seconds_between(F.col("last_sync_at"), as_of).alias("seconds_since_sync"),
        F.lit("never started").alias("scheduler_status"),
        "pending_events", "pending_sales", "pending_supplier_deliveries", "pending_order_events",
        "pending_checkout_blocks", "products_out_of_date", "source_rows_not_loaded",
    )


#: Length of the slices in which events are put in order.
SLICE_SECONDS = 600


def checkout_blocked_causes(state: RefreshState, website_sync_lines: DataFrame) -> DataFrame:
    """Per blocked checkout line: website number and true combined stock at that moment, and the cause.

    The blocked event lies in refresh window k. The website number it saw is
    the after-number of the latest earlier refresh that lists the product, less
    the product's reservations since then; the true stock is the product's shelf
    total after window k-1 plus the shelf changes in window k before the event.

    Those changes are summed in two levels: totals of the ten-minute slices
    before the event's own, and the events before it in its slice. Events are put
    in order only inside slices of a product that hold a blocked line, so a
    product with very many events is spread over many tasks. A product's slices
    are summed by one task; their number grows with time and not with data.
    """
    res_units = F.when(F.col("event_type") == "reservation", F.col("units")).otherwise(0)
    placed = state.placed.withColumn("_slice", F.coalesce(F.floor(F.unix_seconds("arrival_ts") / SLICE_SECONDS), F.lit(2**62)))
    key = ["product_code", "window_idx", "_slice"]
    totals = placed.groupBy(*key).agg(F.sum("quantity_change").alias("_dq"), F.sum(res_units).alias("_rq"))

    # A refresh sets its number after all slices of its window. It holds until the next refresh that lists the product.
    shown = refresh.stage_sync_lines(website_sync_lines).join(state.windows.select("sync_no", "window_idx"), "sync_no").select(
        F.col("item_no").alias("product_code"), "window_idx", F.lit(2**62 + 1).alias("_slice"), "after_qty")
    in_order = Window.partitionBy("product_code").orderBy("window_idx", "_slice")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    reserved = F.coalesce(F.sum("_rq").over(in_order.rowsBetween(Window.unboundedPreceding, 0)), zero)
    before = totals.unionByName(shown, allowMissingColumns=True).withColumn("_reserved", reserved).select(
        *key, F.coalesce(F.sum("_dq").over(earlier), zero).alias("_opening"),
        (F.last(F.col("after_qty") + F.col("_reserved"), ignorenulls=True).over(earlier) - F.last("_reserved").over(earlier)).alias("_shown"))

    blocked = F.col("event_type") == "checkout_blocked"
    line = F.when(blocked, F.struct("order_ref", "units", "store_code")).alias("_line")  # other events only need their sums
    rows = placed.select(*key, *LOAD_ORDER, "quantity_change", res_units.alias("_rq"), line).join(
        placed.filter(blocked).select(*key).distinct(), key, "left_semi")
    own = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in LOAD_ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.withColumns({"_res": F.sum("_rq").over(own), "_shelf": F.sum("quantity_change").over(own)})
    j = sums.filter("_line is not null").select(*key, "source_ref", "event_ts", "_line.*", "_res", "_shelf").join(before, key)
    actual = (F.col("_opening") + F.coalesce("_shelf", zero)).cast("long")
    website = (F.col("_shown") - F.coalesce("_res", zero)).cast("long")
    return j.select(
        "source_ref", F.col("order_ref").alias("basket"), F.col("event_ts").alias("attempted_at"), "product_code",
        F.col("units").alias("quantity_in_bag"), F.col("store_code").alias("pickup_store"),
        website.alias("website_showed"), actual.alias("actual_combined_at_checkout"),
        F.when(actual < F.col("units"), F.lit("stale website stock"))
        .otherwise(F.lit("stock split across stores")).alias("reason"),
    )


# ---------------------------------------------------------------- sales


def sales_events(ledger: DataFrame) -> DataFrame:
    """Sales under the reporting rule: till sales at their store; online reservations less cancellations
    credited to the pickup store, each on its own business date."""
    et = F.col("event_type")
    return ledger.filter(et.isin("store_sale", "reservation", "cancellation")).select(
        F.col("business_date").alias("full_date"),
        F.when(et == "store_sale", F.col("store_code")).otherwise(F.col("pickup_store_code")).alias("store_code"),
        "product_code",
        F.when(et == "store_sale", F.lit("in-store")).otherwise(F.lit("online")).alias("channel"),
        F.when(et == "cancellation", -F.col("units")).otherwise(F.col("units")).alias("units"),
    )


def _priced(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    prices = dim_product.select("product_code", "product_name", "category", "unit_price")
    return sales.join(prices, "product_code", "left").withColumn(
        "value", (F.col("units").cast("decimal(10,0)") * F.col("unit_price")))


def product_sales(ledger: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    s = _priced(sales_events(ledger), dim_product)
    agg = s.groupBy("full_date", "store_code", "product_code", "channel").agg(
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("value").cast("decimal(31,2)").alias("sales_value_at_current_price"),
        F.first("product_name").alias("product_name"), F.first("category").alias("category"),
    )
    stores = dim_store.select("store_code", "store_name")
    return agg.join(stores, "store_code", "left").select(
        "full_date", "store_code", "store_name", "product_code", "product_name", "category", "channel",
        "units_sold", "sales_value_at_current_price")


def daily_sales(ledger: DataFrame, dim_store: DataFrame, dim_product: DataFrame, dim_date: DataFrame) -> DataFrame:
    s = _priced(sales_events(ledger), dim_product)
    agg = s.groupBy("full_date", "store_code", "channel", "category").agg(
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("value").cast("decimal(31,2)").alias("sales_value_at_current_price"),
    )
    stores = dim_store.select("store_code", "store_name")
    days = dim_date.select("full_date", "day_name", "is_weekend")
    return agg.join(stores, "store_code", "left").join(days, "full_date", "left").select(
        "full_date", "day_name", "is_weekend", "store_name", "channel", "category", "units_sold",
        "sales_value_at_current_price")


# ---------------------------------------------------------------- orders


def open_order_lines(ledger: DataFrame, as_of: Column, days: int = 3) -> DataFrame:
    """Open order lines (order, product) with transfer status, readiness, wait and overdue flag."""
    orders = ledger.filter(F.col("event_type").isin(*ORDER_EVENT_TYPES))
    is_res = F.col("event_type") == "reservation"
    lines = orders.groupBy("order_ref", "product_code").agg(
        F.max_by("event_type", load_order_struct()).alias("last_type"),
        F.max(F.when(is_res, F.col("store_code"))).alias("taken_from"),
        F.max("pickup_store_code").alias("pickup_store"),
        F.max(F.when(is_res, F.col("units"))).alias("units"),
        F.max(F.when(is_res, F.col("event_ts"))).alias("reserved_at"),
        F.max(F.when(F.col("event_type") == "transfer_in", F.col("event_ts"))).alias("arrived_at"),
    )
    open_lines = lines.filter(~F.col("last_type").isin("collection", "cancellation"))
    is_transfer = F.col("taken_from") != F.col("pickup_store")
    status = (
        F.when(F.col("last_type") == "transfer_out", F.lit("in transit"))
        .when((F.col("last_type") == "transfer_in") | ~is_transfer, F.lit("ready for collection"))
        .otherwise(F.lit("waiting to be sent"))
    )
    ready_time = F.when(F.col("last_type") == "transfer_in", F.col("arrived_at")).when(
        ~is_transfer, F.col("reserved_at"))
    x = open_lines.select(
        "order_ref", "pickup_store", "product_code", F.col("units").cast("int").alias("units"), "taken_from",
        is_transfer.alias("is_transfer"), status.alias("line_status"), ready_time.alias("_ready_time"),
        "reserved_at",
    )
    w = Window.partitionBy("order_ref")
    ready = F.min((F.col("line_status") == "ready for collection").cast("int")).over(w) == 1
    x = x.withColumn("order_ready", ready).withColumn(
        "order_ready_at", F.when(F.col("order_ready"), F.max("_ready_time").over(w)))
    elapsed = F.unix_micros(as_of) - F.unix_micros(F.col("order_ready_at"))
    return x.select(
        "order_ref", "pickup_store", "product_code", "units", "taken_from", "is_transfer", "line_status",
        "order_ready", "order_ready_at", "reserved_at",
        whole_minutes_between(F.col("order_ready_at"), as_of).alias("waiting_for_minutes"),
        F.coalesce(elapsed > F.lit(days * 24 * 3_600_000_000), F.lit(False)).alias("overdue"),
    )


# ---------------------------------------------------------------- reconciliation


def reconciliation(shelf_stock: DataFrame, ledger: DataFrame, store_code_map: DataFrame,
                   item_allow_list: DataFrame) -> DataFrame:
    """Source balance against ledger balance for every source store-item pair (source-driven)."""
    stock = shelf_stock.dropDuplicates(["store_no", "item_no"])
    xref = (store_code_map.filter(F.col("source_system") == "STORE").select(
        F.col("source_code").alias("store_no"), "store_code").dropDuplicates(["store_no"]))
    listed = item_allow_list.select(F.col("item_no")).distinct().withColumn("product_code", F.col("item_no"))
    bal = ledger.groupBy("store_code", "product_code").agg(
        F.sum("quantity_change").cast("long").alias("warehouse_in_store"),
        F.sum("reserved_change").cast("long").alias("warehouse_reserved"))
    j = stock.join(xref, "store_no", "left").join(listed, "item_no", "left").join(
        bal, ["store_code", "product_code"], "left")
    wi = F.coalesce(F.col("warehouse_in_store"), F.lit(0))
    wr = F.coalesce(F.col("warehouse_reserved"), F.lit(0))
    return j.select(
        "store_no", "item_no", "store_code", "product_code",
        F.col("in_store_quantity").alias("source_in_store"), "warehouse_in_store",
        F.col("reserved_quantity").alias("source_reserved"), "warehouse_reserved",
        F.when(F.col("product_code").isNull(), F.lit("unknown item"))
        .when(F.col("store_code").isNull(), F.lit("unmapped store"))
        .when((F.col("in_store_quantity") != wi) | (F.col("reserved_quantity") != wr), F.lit("quantity differs"))
        .otherwise(F.lit("match")).alias("status"),
    )


def seven_day_floor(as_of: Column, tz: str = DEFAULT_TZ, days: int = 7) -> Column:
    """Business dates strictly after this are 'the last 7 days' (local date of as_of minus 7 days)."""
    return F.date_sub(local_date(as_of, tz), days)
