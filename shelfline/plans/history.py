"""Stock over time: balances at an instant, daily snapshots, empty shelves, refresh accuracy, late and charged sales.

All read the ledger once, aggregate it by their own key first, and use running
sums from there on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.timefns import DEFAULT_TZ, local_date, whole_seconds_between

PAIR = ["store_code", "product_code"]


def _long_sum(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def stock_at_instant(ledger: DataFrame, at: Column) -> DataFrame:
    """Balances per store and product from the events that had arrived by ``at``, whenever they happened."""
    return ledger.filter(F.col("arrival_ts") <= at).groupBy(*PAIR).agg(
        _long_sum("quantity_change").alias("in_store_quantity"), _long_sum("reserved_change").alias("reserved_quantity"))


# ---------------------------------------------------------------- daily snapshots


def daily_stock(ledger: DataFrame, last_day: Column, first_day: Column | None = None) -> DataFrame:
    """Opening, received, issued and closing units per store, product and day, without gaps up to ``last_day``.

    A pair starts on the first day its stock moves. Only days with movements
    are summed; the days between repeat the balance they were left with.
    ``first_day`` leaves out the days before it. Rows are dealt out by week
    before they are repeated for each day, so that far fewer are shuffled.
    """
    moved = (F.col("quantity_change") != 0) | (F.col("reserved_change") != 0)
    change = F.col("quantity_change")
    days = ledger.filter(moved & (F.col("business_date") <= last_day)).groupBy(*PAIR, "business_date").agg(
        _long_sum(F.greatest(change, F.lit(0))).alias("units_in"), _long_sum(F.greatest(-change, F.lit(0))).alias("units_out"),
        _long_sum("reserved_change").alias("reserved"))
    in_order = Window.partitionBy(*PAIR).orderBy("business_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("business_date").over(in_order), 1), last_day)
    since = F.col("business_date") if first_day is None else F.greatest("business_date", first_day)
    spans = days.select(
        *PAIR, "business_date", "units_in", "units_out", until.alias("until"),
        F.sum(F.col("units_in") - F.col("units_out")).over(so_far).alias("closing"), F.sum("reserved").over(so_far).alias("closing_reserved"),
    ).filter(F.col("until") >= since)
    weeks = spans.withColumn("week", F.explode(F.sequence(F.date_trunc("week", since).cast("date"), F.col("until"), F.expr("interval 7 days"))))
    dealt = weeks.repartition("week", F.pmod(F.xxhash64(*PAIR), F.lit(8)))
    each = dealt.withColumn("snapshot_date", F.explode(F.sequence(F.greatest(since, "week"), F.least("until", F.date_add("week", 6)))))
    today = F.col("snapshot_date") == F.col("business_date")
    units_in, units_out = (F.when(today, F.col(c)).otherwise(0).cast("long") for c in ("units_in", "units_out"))
    return each.select(
        "snapshot_date", *PAIR, (F.col("closing") - units_in + units_out).alias("opening_units"), units_in.alias("units_in"),
        units_out.alias("units_out"), F.col("closing").alias("closing_units"), "closing_reserved")


def write_daily_stock(days: DataFrame, folder: str, edition: int) -> None:
    """Add an edition of some days, as ``daily_stock`` deals them out, to a snapshot table.

    Earlier editions of these days stay but are no longer read. A task writes
    the files of its days side by side, so it need not sort their rows first.
    """
    conf, setting = days.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, "200")
    try:
        days.write.partitionBy("snapshot_date").parquet(f"{folder}/edition={edition}")
    finally:
        conf.set(setting, before)


def read_daily_stock(spark: SparkSession, folder: str) -> DataFrame:
    """The latest edition of every day."""
    table = spark.read.parquet(folder)
    latest = table.groupBy("snapshot_date").agg(F.max("edition").alias("edition"))
    return table.join(F.broadcast(latest), ["snapshot_date", "edition"]).select(
        "snapshot_date", *PAIR, "opening_units", "units_in", "units_out", "closing_units", "closing_reserved")


def restate_daily_stock(ledger: DataFrame, folder: str, edition: int, arrived_after: Column, last_day: Column) -> None:
    """Write anew the days that events which arrived after the last edition belong to, and those that follow them."""
    late = ledger.filter(F.col("arrival_ts") > arrived_after).agg(F.min("business_date")).first()[0]
    if late is not None:
        write_daily_stock(daily_stock(ledger, last_day, F.lit(late)), folder, edition)


# ---------------------------------------------------------------- empty shelves


def stockout_spells(ledger: DataFrame, as_of: Column) -> DataFrame:
    """Spells without a unit on the shelf; events of one instant count together, reserved units don't count."""
    instants = ledger.filter((F.col("event_ts") <= as_of) & (F.col("quantity_change") != 0)).groupBy(*PAIR, "event_ts").agg(
        F.sum("quantity_change").alias("change"))
    in_order = Window.partitionBy(*PAIR).orderBy("event_ts")
    empty = F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) <= 0
    turns = instants.withColumn("empty", empty).withColumn("was_empty", F.lag("empty").over(in_order)).filter(
        ~F.col("empty").eqNullSafe(F.col("was_empty")))
    spells = turns.withColumn("empty_to", F.lead("event_ts").over(in_order)).filter("empty")
    return spells.select(*PAIR, F.col("event_ts").alias("empty_from"), "empty_to",
                         whole_seconds_between(F.col("event_ts"), F.coalesce("empty_to", as_of)).alias("seconds_empty"))


# ---------------------------------------------------------------- refresh accuracy

OUTCOMES = ("matches", "quantity_differs", "unknown_items", "unmapped_stores")


def refresh_mismatches(windows: DataFrame, placed: DataFrame, stock_snapshots: DataFrame, store_code_map: DataFrame,
                       item_allow_list: DataFrame) -> DataFrame:
    """Per finished refresh, how many source balances agreed with the ledger at that moment.

    ``windows`` are the finished refreshes, ``placed`` the ledger with the
    window each event arrived in, or its sums per window; refresh numbers grow with time. Snapshots
    list changed pairs only. A pair's outcome can change only at a refresh
    with a new balance or after events, so each pair gives one row for every
    such change, and a running sum over the refreshes does the rest.
    """
    pair = ["store_no", "item_no"]
    done = windows.select("sync_no", F.col("window_idx").alias("at"))
    noted = stock_snapshots.select("sync_no").distinct().join(done, "sync_no", "full_outer").select(
        "sync_no", F.min("at").over(Window.orderBy("sync_no").rowsBetween(0, Window.unboundedFollowing)).alias("at")).filter("at is not null")
    source = stock_snapshots.join(noted, "sync_no").groupBy(*pair, "at").agg(
        F.max_by(F.struct("in_store_quantity", "reserved_quantity"), "sync_no").alias("source"))
    stores = store_code_map.filter("source_system = 'STORE'").select(F.col("source_code").alias("store_no"), "store_code").distinct()
    moved = placed.groupBy(*PAIR, F.col("window_idx").alias("at")).agg(
        F.sum("quantity_change").alias("shelf"), F.sum("reserved_change").alias("reserved")).join(stores, "store_code").select(
        "store_no", F.col("product_code").alias("item_no"), "at", "shelf", "reserved")

    in_order = Window.partitionBy(*pair).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = source.join(moved, [*pair, "at"], "full_outer").select(
        *pair, "at", F.lead("at").over(in_order).alias("until"), F.last("source", ignorenulls=True).over(so_far).alias("source"),
        F.coalesce(F.sum("shelf").over(so_far), F.lit(0)).alias("shelf"),
        F.coalesce(F.sum("reserved").over(so_far), F.lit(0)).alias("reserved")).filter("source is not null")
    listed = item_allow_list.select("item_no", F.lit(True).alias("listed")).distinct()
    mapped = stores.select("store_no", F.lit(True).alias("mapped")).distinct()
    outcome = (F.when(F.col("listed").isNull(), "unknown_items").when(F.col("mapped").isNull(), "unmapped_stores")
               .when((F.col("source.in_store_quantity") != F.col("shelf"))
                     | (F.col("source.reserved_quantity") != F.col("reserved")), "quantity_differs").otherwise("matches"))
    changes = states.join(listed, "item_no", "left").join(mapped, "store_no", "left").select(
        outcome.alias("outcome"), F.explode(F.array(F.struct(F.col("at"), F.lit(1).alias("n")),
                                                    F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))).alias("c"))
    steps = changes.groupBy(F.col("c.at").alias("window_idx")).pivot("outcome", list(OUTCOMES)).agg(F.sum("c.n"))
    running = Window.orderBy("window_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = windows.join(steps, "window_idx", "left").select("sync_no", "run_at", *[_long_sum_over(c, running) for c in OUTCOMES])
    wrong = F.col("quantity_differs") + F.col("unknown_items") + F.col("unmapped_stores")
    return counts.select("sync_no", "run_at", (F.col("matches") + wrong).alias("pairs_compared"), *OUTCOMES, wrong.alias("store_mismatches"))


def _long_sum_over(name: str, window) -> Column:
    return F.coalesce(F.sum(name).over(window), F.lit(0)).cast("long").alias(name)


# ---------------------------------------------------------------- sales


def sales_completeness(ledger: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Till units per day and store that had arrived by the end of the day, and 1, 3 and 7 local days later."""
    late = F.date_diff(local_date(F.col("arrival_ts"), tz), F.col("business_date"))
    return ledger.filter("event_type = 'store_sale'").groupBy("business_date", "store_code").agg(
        *[_long_sum(F.when(late <= days, F.col("units"))).alias(f"units_day_{days}") for days in (0, 1, 3, 7)],
        _long_sum("units").alias("units_final"), F.max("arrival_ts").alias("last_arrival_at"))


def charged_sales(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Till sales at the price charged and at today's price, per day, store and category.

    ``sales`` are valid till sales that still carry their ``unit_price``.
    """
    units = F.col("units").cast("decimal(10,0)")
    by_product = sales.groupBy("business_date", "store_code", "product_code").agg(
        F.sum("units").alias("units"), F.sum(units * F.col("unit_price")).alias("charged"))
    now = dim_product.select("product_code", "category", F.col("unit_price").alias("price"))
    out = by_product.join(now, "product_code").groupBy("business_date", "store_code", "category").agg(
        _long_sum("units").alias("units_sold"), F.sum("charged").cast("decimal(31,2)").alias("value_charged"),
        F.sum(F.col("units").cast("decimal(18,0)") * F.col("price")).cast("decimal(31,2)").alias("value_at_current_price"))
    return out.withColumn("price_difference", (F.col("value_at_current_price") - F.col("value_charged")).cast("decimal(31,2)"))


# ---------------------------------------------------------------- search and calendar


def event_search(ledger: DataFrame, dim_product: DataFrame, store: str | None = None, category: str | None = None,
                 text: str | None = None, types: list[str] | None = None, first_day: str | None = None,
                 last_day: str | None = None) -> DataFrame:
    """Every ledger event that meets all given filters; ``text`` is looked for in product names and codes, in any case."""
    events, products = ledger, dim_product.select("product_code", "product_name", "category")
    if store is not None:
        events = events.filter(F.col("store_code") == store)
    if types is not None:
        events = events.filter(F.col("event_type").isin(types))
    if first_day is not None:
        events = events.filter(F.col("business_date") >= F.to_date(F.lit(first_day)))
    if last_day is not None:
        events = events.filter(F.col("business_date") <= F.to_date(F.lit(last_day)))
    if category is not None:
        products = products.filter(F.col("category") == category)
    if text is not None:
        part = F.lower(F.lit(text))
        products = products.filter(F.contains(F.lower("product_name"), part) | F.contains(F.lower("product_code"), part))
    return events.join(products, "product_code").select(
        "source_ref", "event_ts", "business_date", "event_type", "store_code", "product_code", "product_name", "category", "units")


def calendar_with_events(calendar: DataFrame, ledger: DataFrame) -> DataFrame:
    """The calendar with the number of ledger events booked on each day."""
    booked = ledger.groupBy(F.col("business_date").alias("full_date")).agg(F.count("*").alias("stock_events"))
    return calendar.join(booked, "full_date", "left").select(*calendar.columns, F.coalesce("stock_events", F.lit(0)).alias("stock_events"))
