"""What happened next, and why: blocked demand, order milestones, stock differences, refresh intervals, next week's sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.codes import shelf_delta
from shelfline.functions.timefns import DEFAULT_TZ, instant_from_utc_wall, local_date, whole_seconds_between
from shelfline.operators import staging

PAIR = ["store_code", "product_code"]


def _units(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


# ---------------------------------------------------------------- checkouts and orders


def blocked_demand_outcome(checkout_lines: DataFrame, shelf_products: DataFrame) -> DataFrame:
    """Per basket and item blocked at checkout, what the customer bought of it later, and the value that was lost."""
    line, at = ["basket_id", "item_no"], F.col("attempted_at")
    basket, item = Window.partitionBy("basket_id"), Window.partitionBy(*line)
    blocked, paid = F.coalesce(F.col("result") == "unavailable", F.lit(False)), F.col("outcome") == "paid"
    # Windows and totals share one shuffle by basket.
    seen = staging.stage_checkout_items(checkout_lines).withColumns({
        "first_blocked_at": F.min(F.when(blocked, at)).over(item), "last_paid": F.max(F.when(paid, at)).over(basket),
        "last_checking": F.max(F.when(F.col("outcome") == "checking", at)).over(basket)}).filter("first_blocked_at is not null")
    totals = seen.groupBy(*line).agg(
        F.first("first_blocked_at").alias("first_blocked_at"), F.count_if(blocked).alias("blocked_attempts"),
        F.max(F.when(blocked, F.col("quantity"))).alias("units_wanted"),
        _units(F.when(paid & (at > F.col("first_blocked_at")), F.col("quantity"))).alias("units_bought"),
        F.first("last_paid").alias("last_paid"), F.first("last_checking").alias("last_checking"))
    lost = totals.withColumn("units_lost", F.greatest(F.col("units_wanted") - F.col("units_bought"), F.lit(0)).cast("long")).join(
        shelf_products.select("item_no", "shelf_price"), "item_no", "left")
    did = (F.when(F.col("units_lost") == 0, "bought it").when(F.col("units_bought") > 0, "bought fewer")
           .when(F.col("last_paid") > F.col("first_blocked_at"), "bought the rest")
           .when(F.col("last_checking") > F.col("first_blocked_at"), "undecided").otherwise("left"))
    return lost.select(
        *line, "first_blocked_at", "blocked_attempts", "units_wanted", "units_bought", "units_lost",
        (F.col("units_lost").cast("decimal(20,0)") * F.col("shelf_price")).cast("decimal(31,2)").alias("value_lost"), did.alias("customer_did"))


def order_milestones(reservations: DataFrame, checkout_lines: DataFrame, basket_commands: DataFrame) -> DataFrame:
    """Per order, when its basket was started, ordered, ready for pickup and closed, and the time between."""
    local, status = F.col("store_no") == F.col("pickup_store_no"), F.col("status")
    ready = F.when(local, F.col("reserved_at")).otherwise(F.col("arrived_at"))
    is_open = F.some(status.isin("held", "in_transit", "arrived"))
    orders = reservations.groupBy("web_order_ref").agg(
        F.when(is_open, "open").when(F.some(status == "cancelled"), "cancelled").otherwise("collected").alias("state"),
        F.count("*").alias("lines"), F.count_if(~local).alias("transfer_lines"), F.min("reserved_at").alias("ordered_at"),
        F.when(F.every(ready.isNotNull()), F.max(ready)).alias("ready_at"), F.when(~is_open, F.max("closed_at")).alias("closed_at"))
    baskets = checkout_lines.select(F.col("order_no").cast("string").alias("web_order_ref"), "basket_id").filter("web_order_ref is not null").distinct()
    created = basket_commands.filter("command = 'create'").groupBy("basket_id").agg(F.min("sent_at").alias("sent_at"))
    started = baskets.join(created, "basket_id").groupBy("web_order_ref").agg(F.min("sent_at").alias("basket_started_at"))
    return orders.join(started, "web_order_ref", "left").select(
        "web_order_ref", "state", "lines", "transfer_lines", "basket_started_at", "ordered_at", "ready_at", "closed_at",
        whole_seconds_between(F.col("ordered_at"), F.col("ready_at")).alias("seconds_to_ready"),
        whole_seconds_between(F.col("ready_at"), F.col("closed_at")).alias("seconds_to_close"))


# ---------------------------------------------------------------- why stock differs


def _plain(code: Column | str) -> Column:
    return F.lower(F.trim(code))


def _unbooked(validated: DataFrame, delivery_lines: DataFrame) -> DataFrame:
    """Movements that sources reported but the ledger doesn't hold: rejected rows, and deliveries refused for a repeated order."""
    rejected = validated.filter("event_type is not null and reject_reason is not null").select(
        F.lit("rejected_units").alias("cause"), "source_system", "store_source_code", "item_no", "event_type", "units",
        F.coalesce("event_ts", "arrival_ts").alias("at"))
    twice = staging.delivery_docket_decisions(delivery_lines).filter("refused").select("delivery_no")
    refused = delivery_lines.dropDuplicates(["delivery_no", "line_no"]).join(twice, "delivery_no", "left_semi").select(
        F.lit("refused_units").alias("cause"), F.lit("SUPPLY").alias("source_system"), F.col("location_code").alias("store_source_code"), "item_no",
        F.lit("supplier_delivery").alias("event_type"), (F.col("cartons") * F.col("units_per_carton")).alias("units"),
        F.coalesce(instant_from_utc_wall(F.col("delivered_at_utc")), "received_at").alias("at"))
    return rejected.unionByName(refused).filter("units > 0").withColumn("change", shelf_delta(F.col("event_type"), F.col("units"))).filter("change != 0")


def explain_stock_differences(latest: DataFrame, ledger: DataFrame, validated: DataFrame, delivery_lines: DataFrame,
                              stock_snapshots: DataFrame, store_code_map: DataFrame, item_allow_list: DataFrame) -> DataFrame:
    """Split the difference between source and ledger stock at the ``latest`` refresh (one row) by its causes.

    Events that happened before the refresh and arrived after it are late.
    Rejected and refused rows count where their codes mean the pair once case and
    outer blanks are ignored. What is left is unexplained.
    """
    pair, run_at = ["store_no", "item_no"], F.col("run_at")
    now = F.broadcast(latest.select(F.col("sync_no").alias("last_sync"), "run_at"))
    codes = store_code_map.select("source_system", "source_code", "store_code").distinct()
    stores = codes.filter("source_system = 'STORE'").select(F.col("source_code").alias("store_no"), "store_code")
    source = stock_snapshots.join(now, F.col("sync_no") <= F.col("last_sync")).groupBy(*pair).agg(
        F.max_by("in_store_quantity", "sync_no").cast("long").alias("source_units"))
    booked = ledger.filter("quantity_change != 0").join(now).groupBy(*PAIR).agg(
        _units(F.when(F.col("arrival_ts") <= run_at, F.col("quantity_change"))).alias("ledger_units"),
        _units(F.when((F.col("event_ts") <= run_at) & (F.col("arrival_ts") > run_at), F.col("quantity_change"))).alias("late_units"))
    compared = source.join(item_allow_list.select("item_no"), "item_no", "left_semi").join(stores, "store_no").join(
        booked.withColumnRenamed("product_code", "item_no"), ["store_code", "item_no"], "left").fillna(0, ["ledger_units", "late_units"])
    differing = compared.filter("source_units != ledger_units").withColumn("item", _plain("item_no"))

    places = codes.select("source_system", _plain("source_code").alias("place"), "store_code").distinct()
    unbooked = _unbooked(validated, delivery_lines).join(now).filter(F.coalesce(F.col("at") <= run_at, F.lit(True))).groupBy(
        "source_system", _plain("store_source_code").alias("place"), _plain("item_no").alias("item")).pivot(
        "cause", ["rejected_units", "refused_units"]).agg(F.sum("change"))
    causes = unbooked.join(places, ["source_system", "place"]).groupBy("store_code", "item").agg(
        *[_units(c).alias(c) for c in ("rejected_units", "refused_units")])
    difference, known = F.col("source_units") - F.col("ledger_units"), ["late_units", "rejected_units", "refused_units"]
    return differing.join(causes, ["store_code", "item"], "left").fillna(0, known).select(
        *pair, "source_units", "ledger_units", difference.alias("difference"), *known,
        (difference - sum(map(F.col, known))).alias("unexplained_units"))


# ---------------------------------------------------------------- refresh intervals


def refresh_interval_trial(ledger: DataFrame, web_catalogue: DataFrame, as_of: Column, intervals: tuple[int, ...] = (180, 3600, 86400)) -> DataFrame:
    """How long and how far website numbers would be wrong, were they refreshed every so many seconds.

    Between refreshes a number follows the website's own orders, so all other
    events since the last refresh add up to its error. Each refresh starts from
    nothing: events are grouped by the refresh that follows them, and a busy
    product is as many groups as it has refreshes.
    """
    others = ledger.filter((F.col("event_type") != "reservation") & (F.col("quantity_change") != 0) & (F.col("event_ts") <= as_of))
    instants = others.join(web_catalogue.select("item_no"), F.col("product_code") == F.col("item_no"), "left_semi").groupBy(
        F.col("product_code").alias("item_no"), F.unix_micros("event_ts").alias("at")).agg(F.sum("quantity_change").alias("change"))
    length = F.col("interval_seconds").cast("long") * 1_000_000
    placed = instants.withColumn("interval_seconds", F.explode(F.array(*map(F.lit, intervals)))).withColumn(
        "refresh", F.col("at") + F.pmod(-F.col("at"), length))
    in_order = Window.partitionBy("item_no", "interval_seconds", "refresh").orderBy("at")
    following, end = F.lead("at").over(in_order), F.unix_micros(as_of)
    errors = placed.select(
        "interval_seconds", "item_no", (-F.sum("change").over(in_order)).alias("error"),
        (F.coalesce(following, F.least("refresh", end)) - F.col("at")).alias("lasted"),
        (following.isNull() & (F.col("refresh") <= end)).alias("met"))

    def seconds(wrong: Column) -> Column:
        return F.floor(_units(F.when(wrong, F.col("lasted"))) / 1_000_000).cast("long")

    return errors.groupBy("interval_seconds", "item_no").agg(
        F.count_if(F.col("met") & (F.col("error") != 0)).alias("corrections"), seconds(F.col("error") > 0).alias("seconds_too_high"),
        seconds(F.col("error") < 0).alias("seconds_too_low"), F.greatest(F.max("error"), F.lit(0)).cast("long").alias("most_too_high"))


# ---------------------------------------------------------------- next week's sales


def forecast_store_demand(ledger: DataFrame, cut_off: Column, weeks: int = 12, tz: str = DEFAULT_TZ) -> DataFrame:
    """Units that each store's tills should sell of a product in the week from ``cut_off``, a local midnight.

    The forecast is the weekly average of the last ``weeks`` weeks, from events
    that had arrived by then. Shelves that hold less run out. The week before and,
    once known, the week itself stand beside it.
    """
    day = F.date_diff("business_date", local_date(cut_off, tz))
    known, sold = F.col("arrival_ts") < cut_off, F.col("event_type") == "store_sale"

    def units(condition: Column) -> Column:
        return _units(F.when(sold & condition, F.col("units")))

    pairs = ledger.groupBy(*PAIR).agg(
        F.some(known & sold).alias("sells"), (units(known & day.between(-7 * weeks, -1)) / weeks).alias("forecast_units"),
        _units(F.when(known, F.col("quantity_change"))).alias("in_store_quantity"), units(known & day.between(-7, -1)).alias("last_week_units"),
        units(day.between(0, 6)).alias("actual_units"))
    return pairs.filter("sells").select(
        *PAIR, "forecast_units", "in_store_quantity", (F.col("forecast_units") > F.col("in_store_quantity")).alias("runs_out"),
        "last_week_units", "actual_units")
