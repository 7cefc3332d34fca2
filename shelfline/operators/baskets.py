"""The web shop's basket log, replayed for all baskets at once.

Whether a command is accepted depends only on when its basket was opened and
paid, never on the contents, so answers come first and running values over the
accepted commands give the contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.codes import text_or_empty


def replay(commands: DataFrame, checkout_lines: DataFrame, postcode_areas: DataFrame) -> DataFrame:
    """Accept or refuse every create, add and remove, in order of time and number.

    Returns the commands with accepted, refusal_reason, quantity_after (of the
    command's item) and basket_lines (items in the basket afterwards).
    """
    known = postcode_areas.select(F.col("postcode").alias("customer_postcode"), F.lit(True).alias("_known")).distinct()
    paid = checkout_lines.filter("outcome = 'paid'").groupBy("basket_id").agg(F.min("attempted_at").alias("_paid_at"))
    c = commands.dropDuplicates(["command_no"]).join(known, "customer_postcode", "left").join(paid, "basket_id", "left")
    is_create, is_add, is_remove = (F.col("command") == kind for kind in ("create", "add", "remove"))

    until_now = Window.unboundedPreceding, Window.currentRow
    basket = Window.partitionBy("basket_id").orderBy("sent_at", "command_no")
    created = F.max(F.coalesce(is_create & F.col("_known"), F.lit(False))).over(basket.rowsBetween(*until_now))
    is_open = created & (F.col("_paid_at").isNull() | (F.col("sent_at") < F.col("_paid_at")))
    number, item, shown = text_or_empty(F.col("basket_id").cast("string")), text_or_empty(F.col("item_no")), F.col("website_qty_shown")
    not_open = F.format_string("Basket %s is not open", number)
    reason = (
        F.when(is_create & F.col("_known").isNull(), F.format_string("Unknown postcode %s", text_or_empty(F.col("customer_postcode"))))
        .when(is_add & (F.coalesce("quantity", F.lit(0)) <= 0), F.lit("Quantity must be positive"))
        .when((is_add | is_remove) & ~F.col("_open"), not_open)
        .when(is_add & (shown.isNull() | F.col("item_no").isNull()), F.format_string("Item %s is not sold online", item))
        .when(is_add & (F.col("quantity") > shown),
              F.format_string("Website shows only %s of %s in stock", text_or_empty(shown.cast("string")), item)))
    answered = c.withColumn("_open", is_open).withColumn("refusal_reason", reason).withColumn("accepted", F.col("refusal_reason").isNull())

    # What the last accepted command left of an item: its quantity, or 0 once removed.
    left = F.when(F.col("accepted") & is_add, F.col("quantity")).when(F.col("accepted") & is_remove, F.lit(0))
    same_item = Window.partitionBy("basket_id", "item_no").orderBy("sent_at", "command_no")
    after = F.coalesce(F.last(left, ignorenulls=True).over(same_item.rowsBetween(*until_now)), F.lit(0))
    counted = answered.withColumn("_after", after).withColumn("_before", F.coalesce(F.lag("_after").over(same_item), F.lit(0)))
    change = (F.col("_after") > 0).cast("int") - (F.col("_before") > 0).cast("int")
    return counted.select(
        "command_no", "basket_id", "command", "item_no", "sent_at", "accepted", "refusal_reason",
        F.nullif("_after", F.lit(0)).alias("quantity_after"),
        F.sum(change).over(basket.rowsBetween(*until_now)).cast("long").alias("basket_lines"))


def contents(answers: DataFrame) -> DataFrame:
    """The items and quantities each basket holds after its last command."""
    last = answers.filter("item_no is not null").groupBy("basket_id", "item_no").agg(
        F.max_by(F.struct("quantity_after"), F.struct("sent_at", "command_no")).alias("last"))
    return last.select("basket_id", "item_no", F.col("last.quantity_after").alias("quantity")).filter("quantity is not null")
