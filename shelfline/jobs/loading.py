"""Jobs over the source folder: capture, dimensions, transform and the ledger load.

Each job takes a SparkSession and the folder holding the source tables and
returns a DataFrame. Jobs that must write (the ledger load) write into a new
warehouse folder under the cluster's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import dimensions as dims
from shelfline.operators import etl, staging
from shelfline.plans.ledger import Warehouse, run_etl
from shelfline.plans.state import NewState
from shelfline.sources.readers import read_sources, source_feed_summary


def read_source_feeds(spark: SparkSession, root: str) -> DataFrame:
    return source_feed_summary(spark, root)


def stage_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return staging.stage_sale_lines(t["till_lines"]).select(
        "source_ref", "sale_no", "line_no", "store_no", "item_no", "quantity", "sold_at")


def stage_delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lines as staged; deliveries under a supplier order that is taken are reported in ``refused_deliveries``."""
    staged = staging.stage_delivery_lines(read_sources(spark, root)["delivery_lines"], with_refusals=True)
    new = NewState(spark, "deliveries")
    new.store("refused_deliveries", staged.filter("refusal_reason is not null").select(
        "delivery_no", "supplier_id", "supplier_order_no", "refusal_reason"))
    return staged.filter("refusal_reason is null").select(
        "source_ref", "delivery_no", "line_no", "supplier_id", "supplier_order_no", "location_code", "item_no",
        "cartons", "units_per_carton", "delivered_at_utc")


def stage_reservation_changes(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return staging.stage_reservation_changes(t["reservations"]).select(
        "source_ref", "reservation_no", "change_type", "store_no", "pickup_store_no", "item_no", "quantity",
        "web_order_ref", "changed_at")


def stage_checkout_items(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return staging.stage_checkout_items(t["checkout_lines"]).select(
        "source_ref", "attempt_no", "basket_id", "item_no", "quantity", "pickup_cp_code", "result", "attempted_at")


def stage_sync_lines(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return staging.stage_sync_lines(t["website_sync_lines"]).select(
        "source_ref", "sync_no", "run_at", "item_no", "before_qty", "after_qty")


def normalise_events(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return etl.normalise_events(etl.StagedFeeds.from_sources(t)).select(
        "source_ref", "stg_table", "source_system", "event_type", "skip_reason", "store_source_code",
        "pickup_source_code", "item_no", "units", "event_ts", "order_ref")


def conform_events(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    conformed = etl.conform_events(etl.normalise_events(etl.StagedFeeds.from_sources(t)), etl.Masters.from_sources(t))
    return conformed.select(
        "source_ref", "event_type", "item_no", "product_code", "store_code", "pickup_store_code", "business_date",
        "event_ts", "units", "quantity_change", "reserved_change")


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    return etl.transform(read_sources(spark, root)).select("source_ref", "event_type", "reject_reason")


def ledger_events(spark: SparkSession, root: str) -> DataFrame:
    """The full-load ledger as a lazy plan (no event ids), for reports that read it."""
    return etl.ledger_events(read_sources(spark, root))


def ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """One load pass into the session's warehouse, or else into a new one; returns the whole ledger."""
    tables = read_sources(spark, root)
    wh = Warehouse.stored(spark) or Warehouse.fresh(spark, "ledger")
    run_etl(spark, tables, wh)
    return wh.ledger().select(*etl.LEDGER_COLUMNS)


def ledger_rejects(spark: SparkSession, root: str) -> DataFrame:
    return etl.rejects(etl.transform(read_sources(spark, root)))


def staging_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every staged row after one pass, read back from the warehouse the pass wrote."""
    tables = read_sources(spark, root)
    wh = Warehouse.fresh(spark, "outcomes")
    run_etl(spark, tables, wh)
    return wh.current_outcomes().select("source_ref", "stg_table", "load_status", "note")


def etl_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit row of one full pass from an empty ledger (empty if no row was waiting)."""
    tables = read_sources(spark, root)
    wh = Warehouse.fresh(spark, "audit")
    run_etl(spark, tables, wh, trigger="manual")
    return wh.runs().select("trigger_source", "rows_read", "rows_loaded", "rows_rejected", "rows_skipped")


def staging_ledger(spark: SparkSession, root: str) -> DataFrame:
    return etl.staging_ledger(etl.transform(read_sources(spark, root)))


def source_lineage(spark: SparkSession, root: str) -> DataFrame:
    tables = read_sources(spark, root)
    feeds = etl.StagedFeeds.from_sources(tables)
    ledger = etl.valid_events(etl.transform(tables, feeds=feeds))
    return etl.source_lineage(ledger, feeds).select(
        "source_ref", "event_type", "source_table", "source_id", "source_line", "source_time")


def load_dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension; members that the session's warehouse has keep their keys."""
    t, wh = read_sources(spark, root), Warehouse.stored(spark)
    return dims.load_dim_product(t["item_allow_list"], t["shelf_products"], wh and wh.dimension("dim_product")).select(
        "product_key", "product_code", "product_name", "category", "unit_price")


def load_dim_store(spark: SparkSession, root: str) -> DataFrame:
    """The store dimension; members that the session's warehouse has keep their keys."""
    t, wh = read_sources(spark, root), Warehouse.stored(spark)
    return dims.load_dim_store(t["store_code_map"], t["store_master"], wh and wh.dimension("dim_store")).select(
        "store_key", "store_code", "store_name", "channel", "suburb", "postcode")


def item_catalogue(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return dims.item_catalogue(t["shelf_products"], t["web_catalogue"], t["item_allow_list"])


def store_code_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    dim_store = dims.store_rows(t["store_code_map"], t["store_master"])
    return dims.store_code_matrix(dim_store, t["store_code_map"])
