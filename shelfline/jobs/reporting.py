"""Report and dashboard jobs over the source folder.

Each job runs one report on the ledger of the session's warehouse
(``spark.shelfline.warehouse``). Without one, it rebuilds the ledger as a lazy
plan from the source feeds (what a full load would write); Catalyst prunes the
plan to the columns and feeds the report needs. Time-relative reports use a fixed
``as_of`` instant, by default the end of the data period.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.timefns import DEFAULT_TZ, instant, local_date
from shelfline.operators import dimensions as dims
from shelfline.operators import etl
from shelfline.plans import followup, history, insights, reports
from shelfline.plans.ledger import Warehouse
from shelfline.plans.state import NewState
from shelfline.sources.readers import read_sources

DEFAULT_AS_OF = "2026-11-01T00:00:00Z"


class ReportContext:
    """Sources, the lazily built ledger and dimensions for one report run."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, tz: str = DEFAULT_TZ):
        self.spark = spark
        self.tables = read_sources(spark, root)
        self.as_of = instant(as_of)
        self.tz = tz

    @cached_property
    def feeds(self) -> etl.StagedFeeds:
        return etl.StagedFeeds.from_sources(self.tables)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.product_rows(self.tables["item_allow_list"], self.tables["shelf_products"])

    @cached_property
    def dim_store(self) -> DataFrame:
        return dims.store_rows(self.tables["store_code_map"], self.tables["store_master"])

    @cached_property
    def masters(self) -> etl.Masters:
        return etl.Masters(self.tables["item_allow_list"], self.dim_product, self.tables["store_code_map"], self.dim_store)

    @cached_property
    def validated(self) -> DataFrame:
        return etl.transform(self.tables, self.tz, masters=self.masters, feeds=self.feeds)

    @cached_property
    def ledger(self) -> DataFrame:
        stored = Warehouse.stored(self.spark)
        if stored:
            return stored.ledger().select(*etl.LEDGER_COLUMNS, "stg_table", "stage")
        return etl.valid_events(self.validated)

    @cached_property
    def refresh(self) -> reports.RefreshState:
        return reports.RefreshState(self.ledger, self.tables["website_sync_lines"], self.dim_product)

    @cached_property
    def stored_refresh(self) -> reports.RefreshState:
        """The same from stored sums, for jobs that need several of its tables."""
        new = NewState(self.spark, "refresh-windows")
        return reports.RefreshState(self.ledger, self.tables["website_sync_lines"], self.dim_product, lambda moves: new.store("moves", moves))

    def stock(self) -> DataFrame:
        return reports.current_stock_by_store(self.ledger, self.dim_store, self.dim_product)

    def online_vs_actual(self) -> DataFrame:
        return reports.online_vs_actual(self.ledger, self.tables["web_catalogue"], self.dim_product)

    def daily_sales(self) -> DataFrame:
        return reports.daily_sales(self.ledger, self.dim_store, self.dim_product, dims.build_dim_date(self.spark))

    def product_sales(self) -> DataFrame:
        return reports.product_sales(self.ledger, self.dim_store, self.dim_product)

    def open_lines(self) -> DataFrame:
        return reports.open_order_lines(self.ledger, self.as_of)

    def reconciliation(self) -> DataFrame:
        return reports.reconciliation(self.tables["shelf_stock"], self.ledger, self.tables["store_code_map"],
                                      self.tables["item_allow_list"])

    def mismatches(self, state: reports.RefreshState) -> DataFrame:
        return history.refresh_mismatches(state.windows, state.moves, self.tables["stock_snapshots"],
                                          self.tables["store_code_map"], self.tables["item_allow_list"])

    def rejects(self) -> DataFrame:
        return etl.rejects(self.validated)

    def causes(self) -> DataFrame:
        return reports.checkout_blocked_causes(self.refresh, self.tables["website_sync_lines"])


# ---------------------------------------------------------------- reports


def current_stock_by_store(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).stock()


def online_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).online_vs_actual()


def online_staleness(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    wrong = c.online_vs_actual().filter(F.col("status") != "matches")
    return reports.online_staleness(c.refresh, c.refresh.placed, wrong, c.rejects(), c.as_of)


def sync_windows(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).refresh.window_counts.select("sync_no", "window_start", "window_end", "events")


def sync_store_changes(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).refresh.store_changes


def sync_website_changes(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).refresh.website_changes


def sync_summary(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).refresh.summary


def website_refresh_load(spark: SparkSession, root: str) -> DataFrame:
    """Finished refreshes as warehouse runs; those not stored yet are added, with the numbers they changed."""
    c = ReportContext(spark, root)
    wh = Warehouse.stored(spark) or Warehouse.fresh(spark, "refreshes")
    state = c.stored_refresh
    wh.append("sync_changes", state.all_changes(), "sync_no")
    mismatches = c.mismatches(state).select(F.col("sync_no").alias("source_sync_no"), "store_mismatches")
    runs = state.runs().drop("store_mismatches").join(mismatches, "source_sync_no").select(
        "sync_id", "source_sync_no", "run_at", "triggered_by", "events_processed", "numbers_changed", "store_mismatches")
    return wh.append("sync_runs", runs, "source_sync_no")


def refresh_mismatch_history(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return c.mismatches(c.refresh)


def stock_at_instant(spark: SparkSession, root: str, at: str = "2026-09-15T03:00:00Z") -> DataFrame:
    return history.stock_at_instant(ReportContext(spark, root).ledger, instant(at))


def daily_stock_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the daily stock table up to the report day and return it."""
    c = ReportContext(spark, root)
    folder = f"{NewState(spark, 'snapshots').folder}/daily_stock"
    history.write_daily_stock(history.daily_stock(c.ledger, local_date(c.as_of, c.tz)), folder, 1)
    return history.read_daily_stock(spark, folder)


def stockout_spells(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return history.stockout_spells(c.ledger, c.as_of)


def sales_completeness(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return history.sales_completeness(c.ledger, c.tz)


def charged_sales(spark: SparkSession, root: str) -> DataFrame:
    """Only the till feed is read: its valid lines keep their charged price through validation."""
    c = ReportContext(spark, root)
    sales = etl.sale_events(c.feeds.sales, "unit_price")
    valid = etl.valid_events(etl.validate_events(etl.conform_events(sales, c.masters, c.tz, keep=("unit_price",))), "unit_price")
    return history.charged_sales(valid, c.dim_product)


def event_search(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return history.event_search(c.ledger, c.dim_product, store="S01", category="Reptile", text="CH",
                                types=["store_sale", "supplier_delivery", "checkout_blocked"],
                                first_day="2026-07-15", last_day="2026-10-15")


def blocked_demand_outcome(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return followup.blocked_demand_outcome(t["checkout_lines"], t["shelf_products"])


def order_milestones(spark: SparkSession, root: str) -> DataFrame:
    """Bring the stored milestones up to date - only orders that moved on are written - and return them."""
    t = read_sources(spark, root)
    wh = Warehouse.stored(spark) or Warehouse.fresh(spark, "orders")
    return wh.update("order_milestones", followup.order_milestones(t["reservations"], t["checkout_lines"], t["basket_commands"]), "web_order_ref")


def explain_stock_differences(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return followup.explain_stock_differences(
        c.refresh.latest(), c.ledger, c.validated, c.tables["delivery_lines"], c.tables["stock_snapshots"], c.tables["store_code_map"],
        c.tables["item_allow_list"])


def refresh_interval_trial(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return followup.refresh_interval_trial(c.ledger, c.tables["web_catalogue"], c.as_of)


def forecast_store_demand(spark: SparkSession, root: str, cut_off: str = "2026-10-17T13:00:00Z") -> DataFrame:
    c = ReportContext(spark, root)
    return followup.forecast_store_demand(c.ledger, instant(cut_off), tz=c.tz)


def build_dim_date(spark: SparkSession, root: str) -> DataFrame:
    return history.calendar_with_events(dims.build_dim_date(spark), ReportContext(spark, root).ledger)


def last_sync_changes(spark: SparkSession, root: str) -> DataFrame:
    return reports.last_sync_changes(ReportContext(spark, root).stored_refresh)


def refresh_history(spark: SparkSession, root: str) -> DataFrame:
    return reports.refresh_history(ReportContext(spark, root).refresh)


def checkout_blocked_causes(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).causes()


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).daily_sales()


def product_sales(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).product_sales()


def open_reservations(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).open_lines()


def reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return ReportContext(spark, root).reconciliation()


# ---------------------------------------------------------------- dashboard


def quality_summary(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.quality_summary(c.rejects(), c.reconciliation(), c.refresh.windows)


def website_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return insights.website_accuracy(ReportContext(spark, root).online_vs_actual())


def channel_sales(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.channel_sales(c.daily_sales(), c.as_of, c.tz)


def best_sellers(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.best_sellers(c.product_sales(), c.stock(), c.as_of, c.tz)


def lost_sales(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.lost_sales(c.ledger, c.daily_sales(), c.dim_product, c.as_of, c.tz)


def store_attention(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.store_attention(c.ledger, c.stock(), c.open_lines(), dims.physical_stores(c.dim_store),
                                    c.as_of, c.tz)


def website_comparison(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.website_comparison(c.online_vs_actual(), c.dim_product, c.tables["web_catalogue"])


def refresh_summary(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.refresh_summary(reports.refresh_history(c.refresh), c.refresh.windows, c.as_of)


def sync_detail(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.sync_detail(c.refresh.all_changes(), c.refresh.latest())


def stock_with_sales(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.stock_with_sales(c.stock(), c.product_sales(), c.as_of, c.tz)


def stock_vs_sold(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.stock_vs_sold(insights.stock_with_sales(c.stock(), c.product_sales(), c.as_of, c.tz))


def low_stock_by_store(spark: SparkSession, root: str) -> DataFrame:
    return insights.low_stock_by_store(ReportContext(spark, root).stock())


def event_history(spark: SparkSession, root: str) -> DataFrame:
    return insights.event_history(ReportContext(spark, root).ledger, limit=50, offset=0)


def blocked_detail(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    return insights.blocked_detail(c.causes(), c.feeds.checkout_items, c.dim_product)


def attempt_audit(spark: SparkSession, root: str) -> DataFrame:
    c = ReportContext(spark, root)
    outcomes = etl.staging_outcomes(c.validated).filter(F.col("stg_table") == etl.STG_CHECKOUT)  # the other feeds aren't read for it
    return insights.attempt_audit(c.feeds.checkout_items, outcomes, c.causes(),
                                  c.tables["store_code_map"])


def order_worklist(spark: SparkSession, root: str) -> DataFrame:
    return insights.order_worklist(ReportContext(spark, root).open_lines())


def store_workload(spark: SparkSession, root: str) -> DataFrame:
    return insights.store_workload(ReportContext(spark, root).open_lines())


def ledger_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of one full load and the refresh log, one row per measure."""
    c = ReportContext(spark, root)
    status = etl.load_status(c.validated).agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("load_status") == "loaded").alias("loaded_events"),
        F.count_if(F.col("load_status") == "rejected").alias("rejected_rows"),
        F.count_if(F.col("load_status") == "skipped").alias("skipped_rows"),
    ).withColumn("_k", F.lit(1))
    syncs = c.tables["website_sync_lines"].groupBy("sync_no").agg(F.min("status").alias("status")).agg(
        F.count_if(F.col("status") == "done").alias("refreshes"),
        F.count_if(F.col("status") != "done").alias("pending_refreshes"),
    ).withColumn("_k", F.lit(1))
    unrec = c.reconciliation().agg(F.count_if(F.col("status") != "match").alias("unreconciled_pairs")) \
        .withColumn("_k", F.lit(1))
    row = status.join(syncs, "_k").join(unrec, "_k")
    measures = ["staged_rows", "loaded_events", "rejected_rows", "skipped_rows", "refreshes", "pending_refreshes",
                "unreconciled_pairs"]
    stack = ", ".join(f"'{m}', cast({m} as bigint)" for m in measures)
    return row.selectExpr(f"stack({len(measures)}, {stack}) as (measure, value)")
