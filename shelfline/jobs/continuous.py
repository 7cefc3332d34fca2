"""Streaming, validation and export jobs over the source folder.

The streaming jobs read the source tables as file streams, run until all
available input is consumed (``availableNow``), and return their final
result read back from the sink, so the result can be compared with the batch
form of the same computation.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import dimensions as dims
from shelfline.operators import etl, quality
from shelfline.plans.joins import checkpoint_dir
from shelfline.plans.ledger import Warehouse, run_etl
from shelfline.sources.export import export_report, read_export
from shelfline.sources.readers import read_sources
from shelfline.streaming import streams
from shelfline.streaming.orders import OrderLog, stream_reservations
from shelfline.streaming.website import WebsiteLog
from shelfline.streaming.website import stream_website_refresh as stream_refreshes


def _scratch(spark: SparkSession, name: str) -> str:
    return os.path.join(checkpoint_dir(spark), f"shelfline-{name}-{uuid.uuid4().hex}")


def stream_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """The four feeds loaded as streams, then one retry pass; equals the batch load."""
    tables = read_sources(spark, root)
    wh = Warehouse.fresh(spark, "stream-ledger")
    q = streams.stream_etl(spark, root, wh, _scratch(spark, "stream-ledger-ckpt"), tables)
    q.awaitTermination()
    streams.retry_quarantine(spark, tables, wh)
    return wh.ledger().select(*etl.LEDGER_COLUMNS)


def stream_balances(spark: SparkSession, root: str) -> DataFrame:
    """Running balances, kept by a stream that follows the passes of a warehouse."""
    wh = Warehouse.fresh(spark, "balances-ledger")
    run_etl(spark, read_sources(spark, root), wh)
    out = _scratch(spark, "balances")
    streams.stream_balances(wh, out, _scratch(spark, "balances-ckpt")).awaitTermination()
    return streams.current_balances(spark, out)


def _website_log(spark: SparkSession, root: str) -> WebsiteLog:
    """Load the feeds, then run all refreshes of the website on that ledger."""
    tables = read_sources(spark, root)
    wh = Warehouse.fresh(spark, "website-ledger")
    run_etl(spark, tables, wh)
    log = WebsiteLog(spark, _scratch(spark, "website"))
    dim_product = dims.product_rows(tables["item_allow_list"], tables["shelf_products"])
    stream_refreshes(root, wh, dim_product, tables["web_catalogue"], log, _scratch(spark, "website-ckpt")).awaitTermination()
    return log


def stream_website_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One run per finished refresh of the website, with its events and the numbers that changed."""
    return _website_log(spark, root).runs()


def stream_website_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every stock number that a refresh of the website changed, when orders lower the numbers in between."""
    return _website_log(spark, root).number_changes()


def stream_reservation_state(spark: SparkSession, root: str) -> DataFrame:
    """Last status of every order line, with the changes that were accepted and refused."""
    log = OrderLog(spark, _scratch(spark, "orders"))
    stream_reservations(root, log, _scratch(spark, "orders-ckpt")).awaitTermination()
    return log.result()


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_constraints(read_sources(spark, root))


def audit_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_barcodes(read_sources(spark, root)["shelf_products"])


def export_stock_report(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Write the current stock report to a new folder and return it read back."""
    from shelfline.jobs.reporting import ReportContext

    report = ReportContext(spark, root).stock().select(
        "store_code", "product_code", "in_store_quantity", "reserved_quantity", "total_on_hand", "low_stock",
        "last_event_at")
    path = export_report(report, _scratch(spark, f"stock-report-{fmt}"), fmt)
    return read_export(spark, path, report.schema, fmt)
