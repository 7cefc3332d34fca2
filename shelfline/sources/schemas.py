"""Declared schemas of the source-system tables.

Every reader in the library applies these schemas instead of inferring types,
so a file whose columns drift is caught before any join runs on it. Money is
DECIMAL(10,2), coordinates DECIMAL(9,6); till, web and store timestamps are
UTC instants, while supplier delivery times are UTC wall-clock values without
a zone (TIMESTAMP_NTZ), exactly as the supply system exports them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_STR = T.StringType()
_INT = T.IntegerType()
_LONG = T.LongType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
_DEG = T.DecimalType(9, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "store_master": _struct(
        ("store_no", _STR), ("store_name", _STR), ("suburb", _STR), ("postcode", _STR),
        ("latitude", _DEG), ("longitude", _DEG),
    ),
    "store_code_map": _struct(
        ("source_system", _STR), ("source_code", _STR), ("store_code", _STR),
        ("approved_by", _STR), ("approved_at", _TS),
    ),
    "postcode_areas": _struct(
        ("postcode", _STR), ("suburb", _STR), ("latitude", _DEG), ("longitude", _DEG),
    ),
    "shelf_products": _struct(
        ("item_no", _STR), ("barcode", _STR), ("description", _STR), ("category", _STR),
        ("shelf_price", _MONEY),
    ),
    "item_allow_list": _struct(("item_no", _STR), ("added_by", _STR), ("added_at", _TS)),
    "web_catalogue": _struct(
        ("item_no", _STR), ("title", _STR), ("web_price", _MONEY), ("available_quantity", _INT),
        ("last_synced_at", _TS),
    ),
    "shelf_stock": _struct(
        ("store_no", _STR), ("item_no", _STR), ("in_store_quantity", _INT),
        ("reserved_quantity", _INT), ("updated_at", _TS),
    ),
    "till_lines": _struct(
        ("sale_no", _LONG), ("line_no", _INT), ("store_no", _STR), ("till_no", _INT),
        ("sold_at", _TS), ("item_no", _STR), ("quantity", _INT), ("unit_price", _MONEY),
        ("received_at", _TS),
    ),
    "delivery_lines": _struct(
        ("delivery_no", _LONG), ("line_no", _INT), ("location_code", _STR), ("supplier_id", _STR),
        ("supplier_order_no", _STR), ("delivered_at_utc", _NTZ), ("item_no", _STR),
        ("cartons", _INT), ("units_per_carton", _INT), ("received_at", _TS),
    ),
    "checkout_lines": _struct(
        ("attempt_no", _LONG), ("basket_id", _LONG), ("customer_postcode", _STR),
        ("pickup_cp_code", _STR), ("attempted_at", _TS), ("outcome", _STR), ("order_no", _LONG),
        ("item_no", _STR), ("quantity", _INT), ("website_qty_shown", _INT), ("result", _STR),
        ("source_cp_code", _STR),
    ),
    "reservations": _struct(
        ("reservation_no", _LONG), ("store_no", _STR), ("pickup_store_no", _STR), ("item_no", _STR),
        ("quantity", _INT), ("web_order_ref", _STR), ("web_line_no", _INT), ("status", _STR),
        ("reserved_at", _TS), ("dispatched_at", _TS), ("arrived_at", _TS), ("closed_at", _TS),
        ("cancel_reason", _STR),
    ),
    "website_sync_lines": _struct(
        ("sync_no", _LONG), ("run_at", _TS), ("triggered_by", _STR), ("status", _STR),
        ("item_no", _STR), ("before_qty", _INT), ("after_qty", _INT),
    ),
    "basket_commands": _struct(
        ("command_no", _LONG), ("basket_id", _LONG), ("command", _STR), ("sent_at", _TS),
        ("customer_postcode", _STR), ("item_no", _STR), ("quantity", _INT), ("website_qty_shown", _INT),
    ),
    "stock_snapshots": _struct(
        ("sync_no", _LONG), ("store_no", _STR), ("item_no", _STR), ("in_store_quantity", _INT),
        ("reserved_quantity", _INT),
    ),
}

# Logs that only single jobs read, beside the source tables every load knows.
LOG_TABLES = ("basket_commands", "stock_snapshots")
SOURCE_TABLES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in LOG_TABLES)

# The four change feeds that become ledger events, and the master data the load needs.
FEED_TABLES = ("till_lines", "delivery_lines", "reservations", "checkout_lines")
MASTER_TABLES = ("item_allow_list", "shelf_products", "store_code_map", "store_master")

# Allowed values of the enumerated text columns.
RESERVATION_STATUSES = ("held", "in_transit", "arrived", "collected", "cancelled")
CHECKOUT_OUTCOMES = ("paid", "blocked", "checking")
CHECKOUT_RESULTS = ("available", "unavailable")
SYNC_STATUSES = ("done", "running")
SYNC_TRIGGERS = ("scheduled", "manual", "initial")
SOURCE_SYSTEMS = ("STORE", "SUPPLY", "ONLINE")


def same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    """True when names, order and types agree; nullability is not compared."""
    if len(actual.fields) != len(declared.fields):
        return False
    return all(
        a.name == d.name and a.dataType == d.dataType
        for a, d in zip(actual.fields, declared.fields)
    )
