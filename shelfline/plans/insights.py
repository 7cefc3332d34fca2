"""Dashboard analytics built on the reports: quality, website accuracy, sales, attention lists, worklists.

Top-k lists always carry a full tie-breaker so their rows are deterministic;
"last 7 days" means business dates after the local date of ``as_of`` minus
seven days, with no upper bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.timefns import DEFAULT_TZ
from shelfline.plans.reports import seven_day_floor


def _one_row(df: DataFrame) -> DataFrame:
    return df.withColumn("_k", F.lit(1))


def quality_summary(rejects: DataFrame, reconciliation: DataFrame, refresh_windows: DataFrame) -> DataFrame:
    rej = _one_row(rejects.agg(F.count(F.lit(1)).alias("rejected_rows")))
    rec = _one_row(reconciliation.agg(
        F.count(F.lit(1)).alias("pairs_compared"),
        F.count_if(F.col("status") == "match").alias("pairs_matching"),
    ))
    last = _one_row(refresh_windows.agg(F.max("run_at").alias("last_sync_at")))
    j = rej.join(rec, "_k").join(last, "_k")
    mism = (F.col("pairs_compared") - F.col("pairs_matching")).alias("pairs_mismatched")
    return j.select(
        "rejected_rows", "pairs_compared", "pairs_matching", mism,
        ((F.col("rejected_rows") > 0) | ((F.col("pairs_compared") - F.col("pairs_matching")) > 0)).alias("incomplete"),
        "last_sync_at",
    )


def website_accuracy(online_vs_actual: DataFrame, k: int = 6) -> DataFrame:
    counts = _one_row(online_vs_actual.agg(
        F.count_if(F.col("status") != "matches").alias("wrong"),
        F.count_if(F.col("overstated_by") > 0).alias("overstated"),
        F.count_if(F.col("overstated_by") < 0).alias("understated"),
    ))
    top = online_vs_actual.filter(F.col("overstated_by") != 0).orderBy(
        F.abs(F.col("overstated_by")).desc(), F.col("product_code").asc()).limit(k)
    w = Window.orderBy(F.abs(F.col("overstated_by")).desc(), F.col("product_code").asc())
    ranked = top.select("product_code", "overstated_by", F.row_number().over(w).alias("rank"))
    return _one_row(ranked).join(counts, "_k").select(
        F.col("rank").cast("int"), "product_code", "overstated_by", "wrong", "overstated", "understated")


def recent(df: DataFrame, as_of: Column, tz: str = DEFAULT_TZ, date_col: str = "full_date") -> DataFrame:
    return df.filter(F.col(date_col) > seven_day_floor(as_of, tz))


def channel_sales(daily_sales: DataFrame, as_of: Column, tz: str = DEFAULT_TZ) -> DataFrame:
    spark = daily_sales.sparkSession
    channels = spark.createDataFrame([("in-store",), ("online",)], "channel string")
    agg = recent(daily_sales, as_of, tz).groupBy("channel").agg(
        F.sum("units_sold").alias("units"), F.sum("sales_value_at_current_price").alias("value"))
    return channels.join(agg, "channel", "left").select(
        "channel", F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("value", F.lit(0)).cast("decimal(31,2)").alias("value"))


def best_sellers(product_sales: DataFrame, stock: DataFrame, as_of: Column, tz: str = DEFAULT_TZ,
                 k: int = 8) -> DataFrame:
    r = recent(product_sales, as_of, tz).groupBy("product_code").agg(
        F.sum("units_sold").alias("units"),
        F.sum(F.when(F.col("channel") == "in-store", F.col("units_sold")).otherwise(0)).alias("in_store_units"),
        F.sum(F.when(F.col("channel") == "online", F.col("units_sold")).otherwise(0)).alias("online_units"),
        F.sum("sales_value_at_current_price").alias("value"),
    ).filter(F.col("units") > 0)
    order = [F.col("units").desc(), F.col("value").desc(), F.col("product_code").asc()]
    top = r.orderBy(*order).limit(k)
    empty = stock.groupBy("product_code").agg(F.count_if(F.col("in_store_quantity") == 0).alias("empty_stores"))
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return ranked.join(empty, "product_code", "left").select(
        F.col("rank").cast("int"), "product_code", F.col("units").cast("long"),
        F.col("in_store_units").cast("long"), F.col("online_units").cast("long"),
        F.col("value").cast("decimal(31,2)"), F.coalesce("empty_stores", F.lit(0)).cast("long").alias("empty_stores"))


def lost_sales(ledger: DataFrame, daily_sales: DataFrame, dim_product: DataFrame, as_of: Column,
               tz: str = DEFAULT_TZ) -> DataFrame:
    blocked = recent(ledger.filter(F.col("event_type") == "checkout_blocked"), as_of, tz, "business_date")
    prices = dim_product.select("product_code", "unit_price")
    b = _one_row(blocked.join(prices, "product_code", "left").agg(
        F.count(F.lit(1)).alias("blocked_lines"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("blocked_units"),
        F.coalesce(F.sum(F.col("units").cast("decimal(10,0)") * F.col("unit_price")), F.lit(0))
        .cast("decimal(31,2)").alias("blocked_value"),
    ))
    online = _one_row(recent(daily_sales, as_of, tz).filter(F.col("channel") == "online").agg(
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("online_units")))
    j = b.join(online, "_k")
    denom = F.col("online_units") + F.col("blocked_units")
    share = F.when(denom != 0, F.round(F.col("blocked_units").cast("decimal(20,0)") / denom, 4))
    return j.select("blocked_lines", "blocked_units", "blocked_value", "online_units",
                    share.cast("decimal(10,4)").alias("lost_share"))


def store_attention(ledger: DataFrame, stock: DataFrame, open_lines: DataFrame, physical: DataFrame,
                    as_of: Column, tz: str = DEFAULT_TZ) -> DataFrame:
    blocked = recent(ledger.filter(F.col("event_type") == "checkout_blocked"), as_of, tz, "business_date") \
        .groupBy("store_code").agg(F.count(F.lit(1)).alias("blocked"))
    empty = stock.filter(F.col("in_store_quantity") == 0).groupBy("store_code").agg(
        F.count(F.lit(1)).alias("empty_shelves"))
    overdue = open_lines.filter("overdue").groupBy(F.col("pickup_store").alias("store_code")).agg(
        F.countDistinct("order_ref").alias("overdue_orders"))
    j = physical.select("store_code").join(blocked, "store_code", "left").join(empty, "store_code", "left") \
        .join(overdue, "store_code", "left")
    z = F.lit(0)
    out = j.select("store_code", F.coalesce("blocked", z).cast("long").alias("blocked"),
                   F.coalesce("empty_shelves", z).cast("long").alias("empty_shelves"),
                   F.coalesce("overdue_orders", z).cast("long").alias("overdue_orders"))
    return out.filter((F.col("blocked") > 0) | (F.col("empty_shelves") > 0) | (F.col("overdue_orders") > 0))


def website_comparison(online_vs_actual: DataFrame, dim_product: DataFrame, web_catalogue: DataFrame) -> DataFrame:
    unlisted = _one_row(web_catalogue.select("item_no").join(
        dim_product.select(F.col("product_code").alias("item_no")), "item_no", "left_anti").agg(
        F.count(F.lit(1)).alias("unlisted_web_items")))
    j = online_vs_actual.join(dim_product.select("product_code", "category"), "product_code", "left")
    comp = F.when(F.col("overstated_by") > 0, F.lit("higher")).when(F.col("overstated_by") < 0, F.lit("lower")) \
        .otherwise(F.lit("equal"))
    return _one_row(j).join(F.broadcast(unlisted), "_k").select(
        "product_code", "category", comp.alias("comparison"), "overstated_by", "unlisted_web_items")


def refresh_summary(history: DataFrame, windows: DataFrame, as_of: Column, days: int = 7) -> DataFrame:
    since = as_of - F.make_dt_interval(F.lit(days))
    r = _one_row(history.filter(F.col("run_at") > since).agg(
        F.count(F.lit(1)).alias("refreshes"),
        F.count_if(F.col("website_numbers_corrected") > 0).alias("refreshes_with_corrections"),
        F.max("website_numbers_corrected").alias("most_corrected"),
        F.sum("units_overstated").alias("units_overstated"),
    ))
    latest = _one_row(windows.agg(F.max_by("sync_no", F.struct("run_at", "sync_no")).alias("latest_sync_no")))
    return r.join(latest, "_k").select(
        "refreshes", "refreshes_with_corrections", F.col("most_corrected").cast("long"),
        F.coalesce("units_overstated", F.lit(0)).cast("long").alias("units_overstated"), "latest_sync_no")


def sync_detail(changes: DataFrame, sync_no_df: DataFrame) -> DataFrame:
    """Changed numbers of one refresh: website rows first, then largest change, then codes."""
    rows = changes.filter("changed").join(F.broadcast(sync_no_df.select("sync_no")), "sync_no", "inner")
    order = [(F.col("store_or_channel") == "ONLINE").desc(), F.abs(F.col("after_qty") - F.col("before_qty")).desc(),
             F.col("store_or_channel").asc(), F.col("product_code").asc(), F.col("measure").asc()]
    return rows.select(
        F.row_number().over(Window.partitionBy("sync_no").orderBy(*order)).cast("int").alias("position"),
        "store_or_channel", "product_code", "measure", "before_qty", "after_qty")


def stock_with_sales(stock: DataFrame, product_sales: DataFrame, as_of: Column, tz: str = DEFAULT_TZ) -> DataFrame:
    sold = recent(product_sales, as_of, tz).groupBy("store_code", "product_code").agg(
        F.sum("units_sold").alias("units_sold_7d"))
    j = stock.join(sold, ["store_code", "product_code"], "left")
    q = F.col("in_store_quantity")
    return j.select(
        "store_code", "product_code", "in_store_quantity", "reserved_quantity",
        F.coalesce("units_sold_7d", F.lit(0)).cast("long").alias("units_sold_7d"),
        F.when(q <= 0, F.lit("out of stock")).when(q <= 2, F.lit("low")).otherwise(F.lit("available"))
        .alias("stock_label"))


def stock_vs_sold(stock_sales: DataFrame, k: int = 10) -> DataFrame:
    per = stock_sales.groupBy("product_code").agg(
        F.sum("in_store_quantity").cast("long").alias("available"),
        F.sum("reserved_quantity").cast("long").alias("reserved"),
        F.sum("units_sold_7d").cast("long").alias("sold"),
        F.count_if(F.col("in_store_quantity") <= 2).alias("low_stores"),
    )
    order = [F.col("available").asc(), F.col("sold").desc(), F.col("product_code").asc()]
    top = per.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_code", "available", "reserved", "sold", "low_stores")


def low_stock_by_store(stock: DataFrame) -> DataFrame:
    return stock.groupBy("store_code").agg(
        F.count_if("low_stock").alias("low_count"),
        F.array_join(F.sort_array(F.collect_list(F.when(F.col("low_stock"), F.col("product_code")))), ", ")
        .alias("low_products"),
    )


def event_history(ledger: DataFrame, limit: int = 50, offset: int = 0, filters: Column | None = None) -> DataFrame:
    """A page of ledger events, newest first, with label fields and the total count.

    The document of a delivery comes from its order number (``PO-<digits>``),
    of a till sale from its receipt; a transfer-in takes its origin from the
    latest transfer-out of the same order and product.
    """
    ev = ledger if filters is None else ledger.filter(filters)
    total = _one_row(ev.agg(F.count(F.lit(1)).alias("total")))
    outs = ledger.filter(F.col("event_type") == "transfer_out").groupBy("order_ref", "product_code").agg(
        F.max_by("store_code", F.struct("arrival_ts", "event_ts", "stage", "source_ref")).alias("origin"),
    ).withColumn("event_type", F.lit("transfer_in"))
    doc = (
        F.when(F.col("event_type") == "supplier_delivery",
               F.nullif(F.regexp_extract(F.col("source_ref"), r"order (PO-[0-9]+) line", 1), F.lit("")))
        .when(F.col("event_type") == "store_sale",
              F.concat(F.lit("Receipt "), F.regexp_extract(F.col("source_ref"), r"^STORE:receipt ([0-9]+) ", 1)))
    )
    supplier = F.when(F.col("event_type") == "supplier_delivery",
                      F.regexp_extract(F.col("source_ref"), r"^SUPPLY:supplier (.*) order .* line [0-9]+$", 1))
    order = [F.col("event_ts").desc_nulls_last()] + [F.col(c).desc_nulls_first() for c in
                                                      ("arrival_ts", "event_ts", "stage", "source_ref")]
    page = ev.orderBy(*order).limit(limit + offset)
    if offset:
        page = page.offset(offset)
    j = page.join(outs, ["order_ref", "product_code", "event_type"], "left")
    return _one_row(j).join(F.broadcast(total), "_k").orderBy(*order).select(
        "source_ref", "event_ts", "event_type", "store_code", "product_code", "units",
        doc.alias("document"), supplier.alias("supplier_id"), "origin", "total")


def blocked_detail(causes: DataFrame, checkout_items: DataFrame, dim_product: DataFrame) -> DataFrame:
    j = causes.join(checkout_items.select("source_ref", "attempt_no", "basket_id"), "source_ref", "left").join(
        dim_product.select("product_code", "unit_price"), "product_code", "left")
    return j.orderBy(F.desc("attempted_at"), "source_ref").select(
        "source_ref", "attempt_no", "basket_id", "attempted_at", "pickup_store", "product_code",
        F.col("quantity_in_bag").alias("units"),
        (F.col("quantity_in_bag").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(31,2)").alias("value"),
        F.when(F.col("reason") == "stale website stock", F.lit("stale")).otherwise(F.lit("split")).alias("cause"))


def attempt_audit(checkout_items: DataFrame, outcomes: DataFrame, causes: DataFrame,
                  store_code_map: DataFrame) -> DataFrame:
    online = (store_code_map.filter(F.col("source_system") == "ONLINE").select(
        F.col("source_code").alias("pickup_cp_code"), F.col("store_code").alias("pickup_store_code"))
        .dropDuplicates(["pickup_cp_code"]))
    attempts = checkout_items.groupBy("basket_id").agg(F.countDistinct("attempt_no").alias("basket_attempts"))
    j = checkout_items.join(online, "pickup_cp_code", "left").join(
        outcomes.select("source_ref", "load_status", "note"), "source_ref", "left").join(
        causes.select("source_ref", F.col("website_showed").alias("report_website_shown"),
                      F.col("actual_combined_at_checkout").alias("report_combined_available")),
        "source_ref", "left").join(attempts, "basket_id", "left")
    return j.select(
        "attempt_no", "item_no", "basket_id", "outcome", "result", "quantity", "website_qty_shown",
        "pickup_store_code", "load_status", "note", "report_website_shown", "report_combined_available",
        (F.col("report_website_shown").isNotNull()
         & (F.col("report_website_shown") != F.col("website_qty_shown"))).alias("website_values_differ"),
        "basket_attempts")


def order_urgency(open_lines: DataFrame) -> DataFrame:
    """Per open order: urgency (1 overdue, 2 to send, 3 in transit, 4 ready) and oldest reservation."""
    return open_lines.groupBy("order_ref", "pickup_store").agg(
        F.min(F.when(F.col("overdue"), 1).when(F.col("line_status") == "waiting to be sent", 2)
              .when(F.col("line_status") == "in transit", 3).otherwise(4)).alias("urgency"),
        F.min("reserved_at").alias("oldest"),
    )


def order_worklist(open_lines: DataFrame) -> DataFrame:
    urg = order_urgency(open_lines)
    pickup = urg.select(F.lit("pickup").alias("role"), F.col("pickup_store").alias("store_code"), "order_ref",
                        "urgency", "oldest")
    senders = open_lines.filter(F.col("is_transfer") & (F.col("line_status") == "waiting to be sent")).select(
        F.col("taken_from").alias("store_code"), "order_ref").distinct()
    source = senders.join(urg.select("order_ref", "urgency", "oldest"), "order_ref", "inner").select(
        F.lit("source").alias("role"), "store_code", "order_ref", "urgency", "oldest")
    both = pickup.unionByName(source)
    w = Window.partitionBy("role", "store_code").orderBy("urgency", "oldest", "order_ref")
    return both.select("role", "store_code", "order_ref", F.col("urgency").cast("int"), "oldest",
                       F.row_number().over(w).cast("int").alias("position"))


def store_workload(open_lines: DataFrame) -> DataFrame:
    send = open_lines.filter(F.col("line_status") == "waiting to be sent").groupBy(
        F.col("taken_from").alias("store_code")).agg(F.count(F.lit(1)).alias("lines_to_send"))
    pick = open_lines.groupBy(F.col("pickup_store").alias("store_code")).agg(
        F.count_if(F.col("line_status") == "in transit").alias("lines_in_transit"),
        F.countDistinct(F.when(F.col("order_ready"), F.col("order_ref"))).alias("orders_ready"),
        F.countDistinct(F.when(F.col("overdue"), F.col("order_ref"))).alias("orders_overdue"),
    )
    j = send.join(pick, "store_code", "full_outer")
    z = F.lit(0)
    out = j.select("store_code", F.coalesce("lines_to_send", z).cast("long").alias("lines_to_send"),
                   F.coalesce("lines_in_transit", z).cast("long").alias("lines_in_transit"),
                   F.coalesce("orders_ready", z).cast("long").alias("orders_ready"),
                   F.coalesce("orders_overdue", z).cast("long").alias("orders_overdue"))
    return out.filter((F.col("lines_to_send") + F.col("lines_in_transit") + F.col("orders_ready")
                       + F.col("orders_overdue")) > 0)
