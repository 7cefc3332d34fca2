"""Website refresh history in the warehouse.

Each finished refresh closes a window of ledger events: those that arrived
after the previous finished refresh and no later than this one. Events are
placed in windows with an equi-join on the UTC hour of arrival against the
windows exploded to the hours they cover (a table bounded by the time span,
not by the data), so no event is compared with every refresh. Events that
arrived after the last finished refresh form one more, still open, window.

Balances before and after a window are running sums over per-window
aggregates, partitioned by store and product, so the ordered work is over at
most one row per window per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.operators.staging import refresh_runs, stage_sync_lines

ONLINE = "ONLINE"


def done_refreshes(website_sync_lines: DataFrame) -> DataFrame:
    """Finished refreshes in run order with their window bounds.

    One row per refresh: sync_no, run_at, triggered_by, window_idx (1..n in
    (run_at, sync_no) order) and window_start (the previous finished
    refresh's run_at, null for the first). Refreshes are bounded by elapsed
    time, so ordering them in one task is cheap.
    """
    return refresh_windows(refresh_runs(website_sync_lines.filter(F.col("status") == "done")))


def refresh_windows(refreshes: DataFrame) -> DataFrame:
    """Finished refreshes (sync_no, run_at, triggered_by) with their place in time and the start of their window."""
    w = Window.orderBy("run_at", "sync_no")
    return refreshes.select(
        "sync_no", "run_at", "triggered_by",
        F.row_number().over(w).alias("window_idx"),
        F.lag("run_at").over(w).alias("window_start"),
    )


def _hour(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)).cast("long")


def assign_windows(events: DataFrame, windows: DataFrame, ts_col: str = "arrival_ts") -> DataFrame:
    """Add ``window_idx``: the refresh window an event arrived in, n + 1 if after the last refresh."""
    bounds = windows.agg(F.count(F.lit(1)).alias("n"), F.min("run_at").alias("first_end"))
    hours = windows.filter(F.col("window_start").isNotNull()).select(
        "window_idx", "window_start", F.col("run_at").alias("window_end"),
        F.explode(F.sequence(_hour(F.col("window_start")), _hour(F.col("run_at")))).alias("_hour"),
    )
    e = events.withColumn("_hour", _hour(F.col(ts_col))).alias("e")
    h = hours.alias("h")
    joined = e.join(
        h,
        (F.col("e._hour") == F.col("h._hour"))
        & (F.col(f"e.{ts_col}") > F.col("h.window_start"))
        & (F.col(f"e.{ts_col}") <= F.col("h.window_end")),
        "left",
    ).select("e.*", F.col("h.window_idx").alias("_idx"))
    joined = joined.crossJoin(F.broadcast(bounds))
    idx = (
        F.when(F.col(ts_col) <= F.col("first_end"), F.lit(1))
        .otherwise(F.coalesce(F.col("_idx"), F.col("n") + F.lit(1)))
        .cast("int")
    )
    return joined.withColumn("window_idx", idx).drop("_idx", "_hour", "n", "first_end")


def window_moves(placed: DataFrame) -> DataFrame:
    """What each window's events moved, per store and product, and how many they were."""
    return placed.groupBy("store_code", "product_code", "window_idx").agg(
        F.sum("quantity_change").alias("quantity_change"), F.sum("reserved_change").alias("reserved_change"),
        F.count(F.lit(1)).alias("events"))


def sync_windows(windows: DataFrame, counted: DataFrame) -> DataFrame:
    """Per finished refresh: window bounds and events arriving in it (empty windows kept).

    ``counted`` has a window and a number of ``events`` in each row.
    """
    counts = counted.groupBy("window_idx").agg(F.sum("events").alias("events"))
    return windows.join(counts, "window_idx", "left").select(
        "sync_no", "window_idx", "window_start", F.col("run_at").alias("window_end"),
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
    )


def sync_store_changes(windows: DataFrame, moves: DataFrame) -> DataFrame:
    """Shelf and reserved balance before and after each window for every pair touched in it.

    'in_store' rows always; 'reserved' rows only when before or after is
    non-zero. ``changed`` is before != after. Both come from one pass over ``moves``.
    """
    n_windows = windows.select("window_idx", "sync_no")
    per_window = moves.join(F.broadcast(n_windows), "window_idx", "inner")
    w = Window.partitionBy("store_code", "product_code").orderBy("window_idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = per_window.select(
        "sync_no", "store_code", "product_code",
        F.sum("quantity_change").over(w).alias("in_store"), F.sum("reserved_change").over(w).alias("reserved"),
        "quantity_change", "reserved_change",
    )

    def measure(name: str, change: str) -> Column:
        return F.struct(F.lit(name).alias("measure"), (F.col(name) - F.col(change)).cast("long").alias("before_qty"),
                        F.col(name).cast("long").alias("after_qty"))

    both = running.select("sync_no", "store_code", "product_code", F.inline(
        F.array(measure("in_store", "quantity_change"), measure("reserved", "reserved_change"))))
    return both.filter("measure = 'in_store' or before_qty <> 0 or after_qty <> 0").withColumn(
        "changed", F.col("before_qty") != F.col("after_qty"))


def sync_website_changes(website_sync_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Website numbers each finished refresh set, for products known to the warehouse."""
    lines = stage_sync_lines(website_sync_lines)
    products = dim_product.select(F.col("product_code").alias("item_no")).distinct()
    known = lines.join(products, "item_no", "left_semi")
    return known.select(
        "sync_no", F.col("item_no").alias("product_code"), F.lit(ONLINE).alias("store_code"),
        F.lit("online_available").alias("measure"), "before_qty", "after_qty",
        (F.col("before_qty") != F.col("after_qty")).alias("changed"),
    )


def sync_summary(windows: DataFrame, store_changes: DataFrame, website_changes: DataFrame) -> DataFrame:
    """Per finished refresh: store, website and total numbers changed."""
    s = store_changes.filter("changed").groupBy("sync_no").agg(F.count(F.lit(1)).alias("store_numbers_changed"))
    wc = website_changes.filter("changed").groupBy("sync_no").agg(
        F.count(F.lit(1)).alias("website_numbers_changed"))
    out = windows.select("sync_no").join(s, "sync_no", "left").join(wc, "sync_no", "left")
    return out.select(
        "sync_no",
        F.coalesce("store_numbers_changed", F.lit(0)).cast("long").alias("store_numbers_changed"),
        F.coalesce("website_numbers_changed", F.lit(0)).cast("long").alias("website_numbers_changed"),
    ).withColumn("numbers_changed", F.col("store_numbers_changed") + F.col("website_numbers_changed"))


def sync_runs(windows: DataFrame, window_counts: DataFrame, summary: DataFrame) -> DataFrame:
    """The warehouse refresh runs: sync id, window event count and numbers changed."""
    return windows.join(window_counts.select("sync_no", "events"), "sync_no", "inner").join(
        summary.select("sync_no", "numbers_changed"), "sync_no", "inner"
    ).select(
        F.col("window_idx").cast("int").alias("sync_id"),
        F.col("sync_no").alias("source_sync_no"), "run_at", "triggered_by",
        F.col("events").alias("events_processed"), "numbers_changed",
        F.lit(None).cast("long").alias("store_mismatches"),
    )
