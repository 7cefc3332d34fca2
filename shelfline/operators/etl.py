"""Transform and validate: staged feed rows into signed ledger events.

``normalise_events`` brings the four staged feeds into one shape;
``conform_events`` attaches warehouse keys, the local business date and the
signed stock deltas; ``validate_events`` gives each row the first reject
reason that applies. The ledger is the valid rows, one per ``source_ref``.

Load order - arrival time, then event time, then lifecycle stage within one
reservation line, then ``source_ref`` - is carried as columns, so windows can
order by it without a materialised event id.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.codes import reserved_delta, reservation_event_type, shelf_delta, text_or_empty
from shelfline.functions.timefns import DEFAULT_TZ, instant_from_utc_wall, local_date
from shelfline.operators import dimensions as dims
from shelfline.operators import staging

SKIP_AVAILABLE = "Available at checkout: if paid, its stock movement is loaded from the store reservation"

STG_SALE = "stg_store_sale_line"
STG_DELIVERY = "stg_supplier_delivery_line"
STG_RESERVATION = "stg_reservation_change"
STG_CHECKOUT = "stg_checkout_item"

# The columns every normalised event carries.
EVENT_COLUMNS = [
    "source_ref", "stg_table", "source_system", "event_type", "skip_reason", "store_source_code",
    "pickup_source_code", "item_no", "units", "event_ts", "order_ref", "arrival_ts", "stage",
]

LOAD_ORDER = ["arrival_ts", "event_ts", "stage", "source_ref"]

LEDGER_COLUMNS = [
    "source_ref", "event_type", "product_code", "store_code", "pickup_store_code", "business_date",
    "event_ts", "arrival_ts", "units", "quantity_change", "reserved_change", "order_ref", "source_system",
]


def load_order(descending: bool = False) -> list[Column]:
    """Sort expressions for load order (nulls last ascending, first descending)."""
    if descending:
        return [F.col(c).desc_nulls_first() for c in LOAD_ORDER]
    return [F.col(c).asc_nulls_last() for c in LOAD_ORDER]


@dataclass
class StagedFeeds:
    """The four staged feeds."""

    sales: DataFrame
    deliveries: DataFrame
    reservation_changes: DataFrame
    checkout_items: DataFrame

    @classmethod
    def from_sources(cls, tables) -> "StagedFeeds":
        return cls(
            staging.stage_sale_lines(tables["till_lines"]),
            staging.stage_delivery_lines(tables["delivery_lines"]),
            staging.stage_reservation_changes(tables["reservations"]),
            staging.stage_checkout_items(tables["checkout_lines"]),
        )

    @classmethod
    def as_sent(cls, tables) -> "StagedFeeds":
        """The feeds for a load pass, which drops copies itself: till and delivery lines, by far the most rows, keep theirs."""
        return replace(cls.from_sources(tables), sales=staging.sale_lines_as_sent(tables["till_lines"]),
                       deliveries=staging.delivery_lines_as_sent(tables["delivery_lines"]))


@dataclass
class Masters:
    """Reference data the conform step needs."""

    item_allow_list: DataFrame
    dim_product: DataFrame
    store_code_map: DataFrame
    dim_store: DataFrame

    @classmethod
    def from_sources(cls, tables, dim_product: DataFrame | None = None,
                     dim_store: DataFrame | None = None) -> "Masters":
        if dim_product is None:
            dim_product = dims.product_rows(tables["item_allow_list"], tables["shelf_products"])
        if dim_store is None:
            dim_store = dims.store_rows(tables["store_code_map"], tables["store_master"])
        return cls(tables["item_allow_list"], dim_product, tables["store_code_map"], dim_store)


def _null(t: str) -> Column:
    return F.lit(None).cast(t)


def sale_events(sales: DataFrame, *keep: str) -> DataFrame:
    """Staged till lines as events, with the staged columns in ``keep`` beside them."""
    return sales.select(
        "source_ref", F.lit(STG_SALE).alias("stg_table"), F.lit("STORE").alias("source_system"),
        F.lit("store_sale").alias("event_type"), _null("string").alias("skip_reason"),
        F.col("store_no").alias("store_source_code"), _null("string").alias("pickup_source_code"),
        "item_no", F.col("quantity").alias("units"), F.col("sold_at").alias("event_ts"),
        _null("string").alias("order_ref"), F.col("received_at").alias("arrival_ts"), F.lit(0).alias("stage"), *keep,
    )


def normalise_events(feeds: StagedFeeds) -> DataFrame:
    """The four staged feeds as one event shape: units, UTC instants, event types, skip reasons.

    Supplier lines also carry their ``delivery_no``, which is null for the rest.
    """
    sales = sale_events(feeds.sales).withColumn("delivery_no", _null("long"))
    deliveries = feeds.deliveries.select(
        "source_ref", F.lit(STG_DELIVERY).alias("stg_table"), F.lit("SUPPLY").alias("source_system"),
        F.lit("supplier_delivery").alias("event_type"), _null("string").alias("skip_reason"),
        F.col("location_code").alias("store_source_code"), _null("string").alias("pickup_source_code"),
        "item_no", (F.col("cartons") * F.col("units_per_carton")).cast("int").alias("units"),
        instant_from_utc_wall(F.col("delivered_at_utc")).alias("event_ts"),
        _null("string").alias("order_ref"), F.col("received_at").alias("arrival_ts"), F.lit(0).alias("stage"),
        "delivery_no",
    )
    steps = feeds.reservation_changes.select(
        "source_ref", F.lit(STG_RESERVATION).alias("stg_table"), F.lit("STORE").alias("source_system"),
        reservation_event_type(F.col("change_type")).alias("event_type"), _null("string").alias("skip_reason"),
        F.col("store_no").alias("store_source_code"), F.col("pickup_store_no").alias("pickup_source_code"),
        "item_no", F.col("quantity").alias("units"), F.col("changed_at").alias("event_ts"),
        F.col("web_order_ref").alias("order_ref"), F.col("changed_at").alias("arrival_ts"), "stage",
        _null("long").alias("delivery_no"),
    )
    blocked = F.coalesce(F.col("result") == "unavailable", F.lit(False))
    checkouts = feeds.checkout_items.select(
        "source_ref", F.lit(STG_CHECKOUT).alias("stg_table"), F.lit("ONLINE").alias("source_system"),
        F.when(blocked, F.lit("checkout_blocked")).alias("event_type"),
        F.when(F.col("result") == "available", F.lit(SKIP_AVAILABLE)).alias("skip_reason"),
        F.col("pickup_cp_code").alias("store_source_code"), F.col("pickup_cp_code").alias("pickup_source_code"),
        "item_no", F.col("quantity").alias("units"), F.col("attempted_at").alias("event_ts"),
        F.concat(F.lit("basket "), F.col("basket_id").cast("string")).alias("order_ref"),
        F.col("attempted_at").alias("arrival_ts"), F.lit(0).alias("stage"), _null("long").alias("delivery_no"),
    )
    return sales.unionByName(deliveries).unionByName(steps).unionByName(checkouts)


def item_lookup(masters: Masters) -> DataFrame:
    """Every item of the allow-list (``_l``) or the product dimension (``_d``).

    A union, unlike a join, lets Spark see how small the lookup is, so that it need not shuffle the events.
    """
    listed = masters.item_allow_list.select(F.col("item_no").alias("_item"), F.lit(True).alias("_l"), F.lit(False).alias("_d"))
    in_dim = masters.dim_product.select(F.col("product_code").alias("_item"), F.lit(False).alias("_l"), F.lit(True).alias("_d"))
    return listed.unionByName(in_dim).groupBy("_item").agg(F.max("_l").alias("_l"), F.max("_d").alias("_d"))


def conform_events(events: DataFrame, masters: Masters, tz: str = DEFAULT_TZ,
                   calendar: tuple[str, str] = ("2020-01-01", "2035-12-31"), keep: tuple[str, ...] = (),
                   unlisted: DataFrame | None = None) -> DataFrame:
    """Attach product, store, pickup-store and local-date keys and signed deltas.

    Columns in ``keep`` pass through. ``unlisted`` may give the rows of :func:`item_lookup` for the
    items of these events that aren't both listed and in the dimension; all others then are. Store lookups go through approved (system, code) pairs only. The mapping
    and store tables are bounded by the number of stores, so they are
    broadcast; the product lookups are left to the optimizer.
    """
    xref = F.broadcast(masters.store_code_map.select("source_system", "source_code", "store_code")
                              .dropDuplicates(["source_system", "source_code"]))
    physical = F.broadcast(dims.physical_stores(masters.dim_store).select("store_code").distinct())
    # One item lookup (allow-list and product dimension together), so the skewed event stream is joined on
    # item once; AQE splits a hot item's partition.
    items = item_lookup(masters) if unlisted is None else unlisted
    others = F.lit(False) if unlisted is None else F.col("e.item_no").isNotNull()
    listed, in_dim = F.coalesce("_l", others), F.coalesce("_d", others)

    e = events.alias("e")
    x1 = xref.alias("x1")
    x2 = xref.alias("x2")
    p1 = physical.select(F.col("store_code").alias("_phys_store")).alias("p1")
    p2 = physical.select(F.col("store_code").alias("_phys_pickup")).alias("p2")
    joined = (
        e.join(items, F.col("e.item_no") == F.col("_item"), "left")
        .join(x1, (F.col("x1.source_system") == F.col("e.source_system"))
              & (F.col("x1.source_code") == F.col("e.store_source_code")), "left")
        .join(x2, (F.col("x2.source_system") == F.col("e.source_system"))
              & (F.col("x2.source_code") == F.col("e.pickup_source_code")), "left")
        .join(p1, F.col("x1.store_code") == F.col("_phys_store"), "left")
        .join(p2, F.col("x2.store_code") == F.col("_phys_pickup"), "left")
    )
    d = local_date(F.col("e.event_ts"), tz)
    lo, hi = calendar
    in_calendar = (d >= F.to_date(F.lit(lo))) & (d <= F.to_date(F.lit(hi)))
    return joined.select(
        *[F.col(f"e.{c}").alias(c) for c in (*EVENT_COLUMNS, *keep)],
        F.when(listed & in_dim, F.col("e.item_no")).alias("product_code"),
        listed.alias("_listed"),
        in_dim.alias("_in_dim"),
        F.col("x1.store_code").alias("store_code"),
        F.col("x2.store_code").alias("pickup_store_code"),
        F.col("_phys_store").isNotNull().alias("_store_physical"),
        F.col("_phys_pickup").isNotNull().alias("_pickup_physical"),
        F.when(in_calendar, d).alias("business_date"),
        shelf_delta(F.col("e.event_type"), F.col("e.units")).alias("quantity_change"),
        reserved_delta(F.col("e.event_type"), F.col("e.units")).alias("reserved_change"),
    )


def _reject_rules() -> list[tuple[Column, Column]]:
    """When a conformed event is rejected, and the reason then given; no condition is ever null."""
    item = text_or_empty(F.col("item_no"))
    return [
        (~F.col("_listed"), F.format_string("Unknown item %s: not on the warehouse product list", item)),
        (F.col("store_code").isNull(),
         F.format_string("No approved %s store mapping for code %s", text_or_empty(F.col("source_system")),
                         text_or_empty(F.col("store_source_code")))),
        (~F.col("_in_dim"), F.format_string("Item %s is not in dim_product yet", item)),
        (~F.col("_store_physical"),
         F.format_string("Store %s is not in dim_store (no STORE mapping)", text_or_empty(F.col("store_code")))),
        (F.col("pickup_source_code").isNotNull() & ~F.col("_pickup_physical"),
         F.format_string("No approved %s store mapping for pickup store %s",
                         text_or_empty(F.col("source_system")), text_or_empty(F.col("pickup_source_code")))),
        (F.col("units").isNull() | (F.col("units") <= 0), F.lit("Quantity must be positive")),
        (F.col("event_ts").isNull(), F.lit("Missing event time")),
        (F.col("business_date").isNull(), F.lit("Event date outside dim_date")),
    ]


def reject_reason() -> Column:
    """The first of eight reject reasons that applies to a conformed event, or null."""
    reason = F.when(F.col("event_type").isNull(), _null("string"))
    for condition, text in _reject_rules():
        reason = reason.when(condition, text)
    return reason


def validate_events(conformed: DataFrame) -> DataFrame:
    """Conformed events with ``reject_reason`` (null when the row loads or is skipped)."""
    return conformed.withColumn("reject_reason", reject_reason())


def transform(tables, tz: str = DEFAULT_TZ, masters: Masters | None = None,
              feeds: StagedFeeds | None = None) -> DataFrame:
    """Stage, normalise, conform and validate all four feeds of a source bundle."""
    feeds = feeds or StagedFeeds.from_sources(tables)
    masters = masters or Masters.from_sources(tables)
    return validate_events(conform_events(normalise_events(feeds), masters, tz))


def valid_events(validated: DataFrame, *keep: str) -> DataFrame:
    """Rows that load: an event type and no reject reason, in ledger columns and those in ``keep``.

    The conditions are tested by themselves: the texts of the reasons would make
    the generated code too long for the JVM to compile.
    """
    loads = F.col("event_type").isNotNull()
    for condition, _ in _reject_rules():
        loads &= ~condition
    return validated.filter(loads).select(*LEDGER_COLUMNS, "stg_table", "stage", *keep)


def ledger_events(tables, tz: str = DEFAULT_TZ) -> DataFrame:
    """The ledger a full load of the source bundle produces, as a lazy DataFrame (no event ids)."""
    return valid_events(transform(tables, tz))


def status_columns() -> list[Column]:
    """load_status (loaded, rejected or skipped) and note (reject or skip reason) of a validated row."""
    return [
        F.when(F.col("event_type").isNull(), F.lit("skipped"))
        .when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("loaded")).alias("load_status"),
        F.coalesce(F.col("reject_reason"), F.col("skip_reason")).alias("note"),
    ]


def load_status(validated: DataFrame) -> DataFrame:
    """Outcome of one pass for each staged row: loaded, rejected or skipped, with a note."""
    return validated.select(
        "source_ref", "stg_table", "source_system", "item_no", "store_source_code", "units", "event_ts",
        "event_type", "reject_reason", *status_columns(),
    )


def staging_outcomes(validated: DataFrame) -> DataFrame:
    return load_status(validated).select("source_ref", "stg_table", "load_status", "note")


def rejects(validated: DataFrame) -> DataFrame:
    """The quarantine: staged rows with a reject reason, as staged."""
    return validated.filter(F.col("event_type").isNotNull() & F.col("reject_reason").isNotNull()).select(
        "source_ref", "source_system", "stg_table", "item_no", "store_source_code", "reject_reason"
    )


def staging_ledger(validated: DataFrame) -> DataFrame:
    """All staged rows with their load status, note and the event type each loaded row became."""
    s = load_status(validated)
    return s.select(
        "source_ref", "stg_table", "item_no", "store_source_code", "units", "event_ts", "load_status", "note",
        F.when(F.col("load_status") == "loaded", F.col("event_type")).alias("loaded_event_type"),
    )


def source_lineage(ledger: DataFrame, feeds: StagedFeeds) -> DataFrame:
    """Each ledger event traced to its staged row and source transaction key and time."""
    keys = (
        feeds.sales.select("source_ref", F.lit("till_lines").alias("source_table"),
                           F.col("sale_no").alias("source_id"), F.col("line_no").alias("source_line"),
                           F.col("sold_at").alias("source_time"))
        .unionByName(feeds.deliveries.select(
            "source_ref", F.lit("delivery_lines").alias("source_table"), F.col("delivery_no").alias("source_id"),
            F.col("line_no").alias("source_line"),
            instant_from_utc_wall(F.col("delivered_at_utc")).alias("source_time")))
        .unionByName(feeds.reservation_changes.select(
            "source_ref", F.lit("reservations").alias("source_table"), F.col("reservation_no").alias("source_id"),
            F.col("web_line_no").alias("source_line"), F.col("changed_at").alias("source_time")))
        .unionByName(feeds.checkout_items.select(
            "source_ref", F.lit("checkout_lines").alias("source_table"), F.col("attempt_no").alias("source_id"),
            _null("int").alias("source_line"), F.col("attempted_at").alias("source_time")))
    )
    return ledger.select("source_ref", "event_type").join(keys, "source_ref", "inner")
