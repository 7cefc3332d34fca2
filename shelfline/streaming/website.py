"""The website's stock numbers, kept by a stream of refreshes.

Each finished refresh is a tick. It sets every web item to its shelf total and
is logged as one run with the numbers it changed. Between ticks the shop's own
orders lower an item's number at once.

A tick needs only the events of its window: those that arrived since the tick
before. What a window moved is stored as sums by item, and a batch works out
its own ticks, the tick after each (its window may have been cut), and windows
that later load passes added events to or took them from. All other runs stay
as they are, and the log ends up the same however its input was split,
repeated or ordered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.operators import refresh
from shelfline.plans.ledger import Warehouse
from shelfline.sources.readers import stream_table
from shelfline.streaming.streams import run_stream

#: ``attempt`` marks what one attempt at a batch wrote; it counts once its runs are written.
TABLES = {
    "refreshes": "sync_no bigint, run_at timestamp, triggered_by string",
    "changed_lines": "sync_no bigint, item_no string",
    "moves": "sync_no bigint, item_no string, moved bigint, ordered bigint, attempt string",
    "changes": "sync_no bigint, item_no string, before_qty bigint, after_qty bigint, attempt string",
    "numbers": "item_no string, available_quantity bigint, last_synced_at timestamp, attempt string",
    "runs": "sync_no bigint, events bigint, numbers_changed bigint, attempt string, batch_id bigint, ledger_run int",
}


def _newest() -> Column:
    return F.struct("batch_id", "ledger_run", "attempt")


class WebsiteLog:
    """Stored refresh runs, the numbers they changed and the current numbers, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        for name, schema in TABLES.items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{folder}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.folder}/{name}")

    def _add(self, name: str, rows: DataFrame) -> None:
        rows.select(*self.read(name).columns).write.mode("append").parquet(f"{self.folder}/{name}")

    def windows(self) -> DataFrame:
        """Finished refreshes in order, each with the start of its window."""
        return refresh.refresh_windows(self.read("refreshes").groupBy("sync_no").agg(
            F.min("run_at").alias("run_at"), F.min("triggered_by").alias("triggered_by")))

    def _latest(self, name: str, *key: str) -> DataFrame:
        """The newest row per key among those of finished attempts."""
        attempts = self.read("runs").select("attempt", "batch_id", "ledger_run").distinct()
        rows = self.read(name)
        values = [c for c in rows.columns if c not in (*key, "attempt")]
        newest = rows.join(attempts, "attempt").groupBy(*key).agg(F.max_by(F.struct(*values), _newest()).alias("r"))
        return newest.select(*key, "r.*")

    def runs(self) -> DataFrame:
        """One row per finished refresh: its place in time, the events of its window and how many numbers changed."""
        latest = self.read("runs").groupBy("sync_no").agg(F.max_by(F.struct("events", "numbers_changed"), _newest()).alias("r"))
        return self.windows().join(latest, "sync_no").select(
            F.col("window_idx").alias("sync_id"), F.col("sync_no").alias("source_sync_no"), "run_at", "triggered_by",
            F.col("r.events").alias("events_processed"), "r.numbers_changed")

    def number_changes(self) -> DataFrame:
        """Every number that a refresh changed, before and after."""
        changes = self._latest("changes", "sync_no", "item_no").filter("before_qty <> after_qty")
        return changes.join(self.windows(), "sync_no").select("sync_no", "item_no", "run_at", "before_qty", "after_qty")

    def numbers(self, web_catalogue: DataFrame, warehouse: Warehouse) -> DataFrame:
        """What the website shows now: the number set by the last refresh, less what was ordered since."""
        last = self.windows().agg(F.max("run_at")).first()[0]
        orders = warehouse.ledger().filter("event_type = 'reservation'")
        since = orders if last is None else orders.filter(F.col("arrival_ts") > F.lit(last))
        ordered = since.groupBy(F.col("product_code").alias("item_no")).agg(F.sum("units").alias("ordered"))
        shown = web_catalogue.select("item_no").join(self._latest("numbers", "item_no"), "item_no", "left").join(ordered, "item_no", "left")
        number = F.coalesce("available_quantity", F.lit(0)) - F.coalesce("ordered", F.lit(0))
        return shown.select("item_no", F.greatest(number, F.lit(0)).cast("long").alias("available_quantity"), F.lit(last).cast("timestamp").alias("last_synced_at"))

    def refresh(self, lines: DataFrame, batch_id: int, warehouse: Warehouse, dim_product: DataFrame, web_catalogue: DataFrame) -> None:
        """Run the refreshes whose log ``lines`` arrive."""
        attempt = uuid.uuid4().hex
        done = lines.filter("status = 'done'")
        self._add("changed_lines", done.filter("before_qty <> after_qty"))
        self._add("refreshes", done.select("sync_no", "run_at", "triggered_by").distinct())
        seen = self.read("runs").agg(F.max("ledger_run")).first()[0] or 0
        loaded = max(warehouse.run_state()[0].values(), default=0)
        windows = self.windows().checkpoint(eager=True)

        ticks = windows.join(done.select("sync_no").distinct(), "sync_no", "left_semi").select("window_idx")
        moved = warehouse.ledger(after=seen).select("arrival_ts").unionByName(warehouse.taken_back(after=seen).select("arrival_ts"))
        due = ticks.union(ticks.select(F.col("window_idx") + 1)).union(refresh.assign_windows(moved, windows).select("window_idx"))
        due = windows.join(due.distinct(), "window_idx", "left_semi").checkpoint(eager=True)
        n, first, last, open_below, least, most = due.agg(F.count("*"), F.min("window_start"), F.max("run_at"), F.count_if(
            F.col("window_start").isNull()), F.min("sync_no"), F.max("sync_no")).first()
        if not n:
            return
        events = warehouse.ledger().filter((F.col("etl_run_id") <= loaded) & (F.col("arrival_ts") <= F.lit(last)))
        if not open_below:
            events = events.filter(F.col("arrival_ts") > F.lit(first))
        placed = refresh.assign_windows(events, windows).join(due.select("window_idx", "sync_no"), "window_idx")
        ordered = F.when(F.col("event_type") == "reservation", F.col("units")).otherwise(0)
        sums = placed.groupBy("sync_no", "store_code", "product_code").agg(
            F.count("*").alias("events"), F.sum("quantity_change").alias("moved"), F.sum("reserved_change").alias("reserved"),
            F.sum(ordered).alias("ordered")).checkpoint(eager=True)

        by_item = sums.groupBy("sync_no", F.col("product_code").alias("item_no")).agg(F.sum("moved").alias("moved"), F.sum("ordered").alias("ordered"))
        items = web_catalogue.select("item_no").distinct()
        self._add("moves", by_item.join(items, "item_no", "left_semi").withColumn("attempt", F.lit(attempt)))
        changes = self._changes(windows, due, attempt).checkpoint(eager=True)
        self._add("changes", changes.withColumn("attempt", F.lit(attempt)))
        self._add("numbers", changes.groupBy("item_no").agg(
            F.max_by("after_qty", "window_idx").alias("available_quantity"), F.max("run_at").alias("last_synced_at")).withColumn("attempt", F.lit(attempt)))

        stores = sums.groupBy("sync_no").agg(F.sum("events").alias("events"), F.sum(
            (F.col("moved") != 0).cast("long") + (F.col("reserved") != 0).cast("long")).alias("stores"))
        known = self.read("changed_lines").filter(F.col("sync_no").between(least, most)).distinct().join(
            dim_product.select(F.col("product_code").alias("item_no")).distinct(), "item_no", "left_semi")
        website = known.join(due, "sync_no", "left_semi").groupBy("sync_no").agg(F.count("*").alias("website"))
        zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
        self._add("runs", due.join(stores, "sync_no", "left").join(website, "sync_no", "left").select(
            "sync_no", zero("events").alias("events"), (zero("stores") + zero("website")).alias("numbers_changed"),
            F.lit(attempt).alias("attempt"), F.lit(batch_id).cast("long").alias("batch_id"), F.lit(loaded).alias("ledger_run")))

    def _changes(self, windows: DataFrame, due: DataFrame, attempt: str) -> DataFrame:
        """Numbers before and after each refresh from the first one due, for the items that moved in a window due.

        An item's number after a refresh is the sum of all it moved up to then,
        or 0. Orders of the next window lower it before the next refresh.
        """
        runs = self.read("runs").groupBy("sync_no").agg(F.max_by("attempt", _newest()).alias("attempt"))
        kept = runs.join(due, "sync_no", "left_anti").select("sync_no", "attempt").union(due.select("sync_no", F.lit(attempt)))
        moves = self.read("moves")
        before = moves.join(runs, ["sync_no", "attempt"], "left_semi").join(due, "sync_no", "left_semi")
        touched = moves.filter(F.col("attempt") == attempt).unionByName(before).select("sync_no", "item_no").distinct()
        items = touched.select("item_no").distinct()
        # A pair that moved in an earlier attempt but no longer does is kept with sums of 0, to overrule its old row.
        valid = moves.join(kept, ["sync_no", "attempt"], "left_semi").join(items, "item_no", "left_semi").select("sync_no", "item_no", "moved", "ordered")
        gone = touched.select("*", F.lit(0).alias("moved"), F.lit(0).alias("ordered"))
        sums = valid.unionByName(gone).groupBy("sync_no", "item_no").agg(F.sum("moved").alias("moved"), F.sum("ordered").alias("ordered"))
        so_far = F.sum("moved").over(Window.partitionBy("item_no").orderBy("window_idx"))
        shown = lambda total: F.greatest(total, F.lit(0)).cast("long")
        log = sums.join(windows, "sync_no").withColumn("total", so_far).select(
            "sync_no", "item_no", "window_idx", "run_at", shown(shown(F.col("total") - F.col("moved")) - F.col("ordered")).alias("before_qty"),
            shown(F.col("total")).alias("after_qty"))
        first = due.agg(F.min("window_idx")).first()[0]
        return log.filter(F.col("window_idx") >= first)


def stream_website_refresh(root: str, warehouse: Warehouse, dim_product: DataFrame, web_catalogue: DataFrame, log: WebsiteLog,
                           checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Refresh the website's numbers whenever the log of finished refreshes under ``root`` grows; returns the started query."""
    def tick(batch: DataFrame, batch_id: int) -> None:
        log.refresh(batch, batch_id, warehouse, dim_product, web_catalogue)

    ticks = stream_table(log.spark, root, "website_sync_lines")
    return run_stream(ticks.writeStream.foreachBatch(tick), checkpoint, available_now, processing_time)
