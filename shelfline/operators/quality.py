"""Table validation: key, not-null, reference and state-rule violations, and barcode checks.

Checks that a transactional database would enforce on write are run here over
whole tables after the fact, and reported as (table, row key, rule) rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.codes import ean13_valid
from shelfline.sources.schemas import CHECKOUT_OUTCOMES, CHECKOUT_RESULTS, RESERVATION_STATUSES, SYNC_STATUSES

# Row keys of each source table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "store_master": ("store_no",),
    "store_code_map": ("source_system", "source_code"),
    "postcode_areas": ("postcode",),
    "shelf_products": ("item_no",),
    "item_allow_list": ("item_no",),
    "web_catalogue": ("item_no",),
    "shelf_stock": ("store_no", "item_no"),
    "till_lines": ("sale_no", "line_no"),
    "delivery_lines": ("delivery_no", "line_no"),
    "checkout_lines": ("attempt_no", "item_no"),
    "reservations": ("reservation_no",),
    "website_sync_lines": ("sync_no", "item_no"),
}

# Columns that must be filled, beyond the keys.
REQUIRED: dict[str, tuple[str, ...]] = {
    "till_lines": ("sold_at", "quantity"),
    "delivery_lines": ("delivered_at_utc", "cartons", "units_per_carton"),
    "shelf_products": ("category",),
}

# Store-code columns and the source system whose mapping they must have.
STORE_CODES: dict[str, tuple[tuple[str, str], ...]] = {
    "till_lines": (("store_no", "STORE"),),
    "shelf_stock": (("store_no", "STORE"),),
    "reservations": (("store_no", "STORE"), ("pickup_store_no", "STORE")),
    "delivery_lines": (("location_code", "SUPPLY"),),
    "checkout_lines": (("pickup_cp_code", "ONLINE"),),
}

ITEM_TABLES = ("item_allow_list", "shelf_stock", "till_lines", "delivery_lines", "checkout_lines", "reservations",
               "website_sync_lines")

POSITIVE: dict[str, tuple[str, ...]] = {
    "till_lines": ("quantity",),
    "delivery_lines": ("cartons", "units_per_carton"),
    "checkout_lines": ("quantity",),
    "reservations": ("quantity",),
}


def _row_key(table: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in TABLE_KEYS[table]])


def _is_one_of(column: str, values: tuple[str, ...]) -> Column:
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def state_rules(table: str) -> list[tuple[str, Column]]:
    """(rule, condition of its violation) for the states that a table's rows can have."""
    if table == "reservations":
        return [
            ("status_invalid", ~_is_one_of("status", RESERVATION_STATUSES)),
            ("closed_mismatch", F.col("status").isin("collected", "cancelled") != F.col("closed_at").isNotNull()),
            ("reason_mismatch", F.col("status").isin("cancelled") != F.col("cancel_reason").isNotNull()),
            ("transfer_same_store", F.col("status").isin("in_transit", "arrived") & (F.col("store_no") == F.col("pickup_store_no"))),
        ]
    if table == "checkout_lines":
        known = F.col("result").isNull() | F.col("result").isin(*CHECKOUT_RESULTS)
        return [("status_invalid", (F.col("outcome").isNotNull() & ~F.col("outcome").isin(*CHECKOUT_OUTCOMES)) | ~known)]
    if table == "website_sync_lines":
        return [("status_invalid", ~F.col("status").isin(*SYNC_STATUSES))]
    return []


def table_violations(table: str, rows: DataFrame, codes: DataFrame, items: DataFrame) -> DataFrame:
    """(table_name, row_key, rule) for every rule that a row of one table breaks.

    The table is read once: each row becomes its key and the list of its broken
    rules as bits, and one aggregation by key joins these and counts the rows.
    """
    checks = [("null_required", F.col(c).isNull()) for c in REQUIRED.get(table, ())]
    checks += [("quantity_not_positive", F.col(c) <= 0) for c in POSITIVE.get(table, ())] + state_rules(table)
    for n, (column, system) in enumerate(STORE_CODES.get(table, ())):
        known = codes.filter(F.col("source_system") == system).select(F.col("source_code").alias(column), F.lit(True).alias(f"_store{n}"))
        rows = rows.join(known, column, "left")
        checks.append(("unknown_store", F.col(f"_store{n}").isNull()))
    if table in ITEM_TABLES:
        rows = rows.join(items.withColumn("_item", F.lit(True)), "item_no", "left")
        checks.append(("unknown_item", F.col("_item").isNull()))
    broken = F.lit(0)
    for n, (_, violated) in enumerate(checks):
        broken = broken + F.when(violated, 1 << n).otherwise(0)
    keys = rows.withColumn("_broken", broken).groupBy(*TABLE_KEYS[table]).agg(F.count("*").alias("_n"), F.bit_or("_broken").alias("_broken"))
    rules = [F.when(F.col("_broken").bitwiseAND(1 << n) != 0, rule) for n, (rule, _) in enumerate(checks)]
    found = F.array_distinct(F.array_compact(F.array(F.when(F.col("_n") > 1, "duplicate_key"), *rules)))
    return keys.select(F.lit(table).alias("table_name"), _row_key(table).alias("row_key"), F.explode(found).alias("rule"))


def audit_constraints(tables) -> DataFrame:
    """Every violation of the source tables' rules, one row per (table, row key, rule)."""
    codes = tables["store_code_map"].select("source_system", "source_code").distinct()
    items = tables["shelf_products"].select("item_no").distinct()
    return reduce(DataFrame.union, (table_violations(name, tables[name], codes, items) for name in TABLE_KEYS)).distinct()


def audit_barcodes(shelf_products: DataFrame) -> DataFrame:
    """Per catalogue item: EAN-13 validity and how many items share the exact barcode text."""
    counts = shelf_products.groupBy("barcode").agg(F.count(F.lit(1)).alias("duplicate_count"))
    return shelf_products.join(counts, "barcode", "left").select(
        "item_no", "barcode", ean13_valid(F.col("barcode")).alias("valid_ean13"),
        F.coalesce(F.col("duplicate_count"), F.lit(1)).cast("long").alias("duplicate_count"))
