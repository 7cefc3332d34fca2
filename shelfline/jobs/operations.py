"""Jobs for the stock, fulfilment and website operators over the source folder.

The request tables these jobs feed to the operators are the source feeds
themselves: till lines are receipts, checkout lines are attempts, paid
attempts are orders, the refresh log's finished runs are refresh ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.functions.timefns import instant
from shelfline.operators import baskets, fulfilment, stock
from shelfline.plans import movements
from shelfline.plans.state import NewState
from shelfline.sources.readers import read_sources

AS_OF = "2026-11-01T00:00:00Z"


def _lines(t) -> DataFrame:
    return fulfilment.checkout_lines_distinct(t["checkout_lines"])


def shelf_totals(spark: SparkSession, root: str) -> DataFrame:
    return stock.shelf_totals(read_sources(spark, root)["shelf_stock"])


def expand_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return stock.expand_deliveries(read_sources(spark, root)["delivery_lines"])


def apply_deliveries(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    after = stock.apply_deliveries(t["shelf_stock"], t["delivery_lines"], t["store_code_map"])
    return NewState(spark, "deliveries").store("shelf_stock", after)


def receipt_lines(till_lines: DataFrame) -> DataFrame:
    """Distinct till lines that form sale requests: with a sale time and a positive quantity."""
    # Dealt out by receipt once, which serves the copies, the header and the sums by receipt that follow.
    lines = till_lines.repartition("sale_no").dropDuplicates(["sale_no", "line_no"]).filter(
        F.col("sale_no").isNotNull() & F.col("sold_at").isNotNull() & (F.col("quantity") > 0))
    receipt = Window.partitionBy("sale_no")
    return lines.select(
        "sale_no", F.min("store_no").over(receipt).alias("store_no"), "item_no", "quantity", F.min("sold_at").over(receipt).alias("sold_at"))


def apply_sales(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return movements.apply_sales(spark, t["shelf_stock"], receipt_lines(t["till_lines"])).read("decisions")


def cancel_overdue(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return movements.cancel_overdue(spark, t["reservations"], t["shelf_stock"], instant(AS_OF)).read("overdue")


def release_overdue_stock(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return movements.release_overdue_stock(spark, t["reservations"], t["shelf_stock"], t["web_catalogue"],
                                           instant(AS_OF)).read("released")


def transfer_times(spark: SparkSession, root: str) -> DataFrame:
    return fulfilment.transfer_times(read_sources(spark, root)["reservations"])


def replay_basket_commands(spark: SparkSession, root: str) -> DataFrame:
    """Answer every basket command; the baskets' contents are stored beside the answers."""
    t = read_sources(spark, root)
    new = NewState(spark, "baskets")
    answers = new.store("answers", baskets.replay(t["basket_commands"], t["checkout_lines"], t["postcode_areas"]))
    new.store("contents", baskets.contents(answers))
    return answers.select("command_no", "basket_id", "accepted", "refusal_reason", "quantity_after", "basket_lines")


def stores_with_stock(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    lines = t["checkout_lines"].select("attempt_no", "item_no", "quantity").distinct()
    return fulfilment.stores_with_stock(lines, t["shelf_stock"])


def source_lines(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    lines = _lines(t).select("attempt_no", "item_no", "quantity", "pickup_cp_code")
    return fulfilment.source_lines(lines, t["shelf_stock"], t["store_code_map"], t["store_master"])


def checkout_decisions(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    lines = _lines(t).select("attempt_no", "item_no", "quantity", "pickup_cp_code")
    return fulfilment.checkout_decisions(lines, t["shelf_stock"], t["store_code_map"], t["store_master"]).select(
        "attempt_no", "item_no", "quantity", "source_store_no", "result", "blocked")


def place_orders(spark: SparkSession, root: str) -> DataFrame:
    """Play all checkouts in time order against the stock there is: who gets it, and from which store."""
    t = read_sources(spark, root)
    return movements.place_orders(spark, t["checkout_lines"], t["shelf_stock"], t["store_code_map"], t["store_master"]).read(
        "decisions").select("attempt_no", "item_no", "outcome", "source_store_no")


def _paid(t) -> DataFrame:
    return _lines(t).filter((F.col("outcome") == "paid") & F.col("order_no").isNotNull())


def create_orders(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return movements.create_orders(spark, _paid(t), t["web_catalogue"], t["store_code_map"]).read("order_lines")


def order_detail(spark: SparkSession, root: str) -> DataFrame:
    """Paid order lines beside their current reservation status."""
    t = read_sources(spark, root)
    orders = fulfilment.create_orders(_paid(t), t["web_catalogue"], t["store_code_map"]).select("order_no", "line_no", "item_no", "quantity")
    res = t["reservations"].select(
        F.col("web_order_ref"), F.col("web_line_no").alias("line_no"), "reservation_no", "status", "store_no")
    j = orders.withColumn("web_order_ref", F.col("order_no").cast("string")).join(
        res, ["web_order_ref", "line_no"], "left")
    return j.select("order_no", "line_no", "item_no", "quantity", "reservation_no", "status", "store_no")


def refresh_website_stock(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return movements.refresh_website(NewState(spark, "website"), t["web_catalogue"], t["shelf_stock"])


def rank_stores_by_distance(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    return fulfilment.rank_stores_by_distance(t["postcode_areas"], t["store_master"])


def _basket_inputs(t):
    lines = fulfilment.basket_lines(t["checkout_lines"])
    postcodes = t["checkout_lines"].groupBy("basket_id").agg(
        F.max_by("customer_postcode", F.struct("attempted_at", "attempt_no")).alias("customer_postcode"))
    return lines, postcodes


def pickup_options(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    lines, postcodes = _basket_inputs(t)
    return fulfilment.pickup_options(lines, postcodes, t["shelf_stock"], t["store_master"], t["postcode_areas"])


def choose_pickup(spark: SparkSession, root: str) -> DataFrame:
    t = read_sources(spark, root)
    lines, postcodes = _basket_inputs(t)
    options = fulfilment.pickup_options(lines, postcodes, t["shelf_stock"], t["store_master"], t["postcode_areas"])
    last = t["checkout_lines"].groupBy("basket_id").agg(
        F.max_by("pickup_cp_code", F.struct("attempted_at", "attempt_no")).alias("pickup_cp_code"))
    choices = fulfilment.with_pickup_store(last, t["store_code_map"], "pickup_cp_code", "choice_store_no").select(
        "basket_id", "choice_store_no")
    ranked = fulfilment.rank_stores_by_distance(t["postcode_areas"], t["store_master"])
    nearest = postcodes.join(ranked.filter(F.col("rank") == 1).select(
        F.col("postcode").alias("customer_postcode"), "store_no"), "customer_postcode", "inner").select(
        "basket_id", "store_no")
    return fulfilment.choose_pickup(choices, options, nearest)
