"""Column expressions for codes, references, signed stock deltas and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ledger event types and the stock columns each one moves, as (shelf sign, reserved sign).
EVENT_DELTAS: dict[str, tuple[int, int]] = {
    "store_sale": (-1, 0),
    "supplier_delivery": (1, 0),
    "reservation": (-1, 1),
    "transfer_out": (0, -1),
    "transfer_in": (0, 1),
    "collection": (0, -1),
    "cancellation": (1, -1),
    "checkout_blocked": (0, 0),
}

# Reservation lifecycle statuses, their ledger event types, and their order within one line.
RESERVATION_EVENT_TYPES = {
    "held": "reservation",
    "in_transit": "transfer_out",
    "arrived": "transfer_in",
    "collected": "collection",
    "cancelled": "cancellation",
}
LIFECYCLE_STAGE = {"held": 1, "in_transit": 2, "arrived": 3, "collected": 4, "cancelled": 5}

ORDER_EVENT_TYPES = ("reservation", "transfer_out", "transfer_in", "collection", "cancellation")

EARTH_RADIUS_KM = 6371.0


def _case(key: Column, mapping: dict, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v))) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    return expr.otherwise(F.lit(default))


def _signed(sign: Column, units: Column) -> Column:
    return F.when(sign == 0, F.lit(0)).otherwise(sign * units).cast("int")


def shelf_delta(event_type: Column, units: Column) -> Column:
    """Signed change of shelf units for an event; 0 for types that do not move the shelf or are null."""
    return _signed(_case(event_type, {k: v[0] for k, v in EVENT_DELTAS.items()}, 0), units)


def reserved_delta(event_type: Column, units: Column) -> Column:
    """Signed change of reserved units for an event; 0 for types that do not move reserved units or are null."""
    return _signed(_case(event_type, {k: v[1] for k, v in EVENT_DELTAS.items()}, 0), units)


def reservation_event_type(status: Column) -> Column:
    return _case(status, RESERVATION_EVENT_TYPES)


def lifecycle_stage(status: Column) -> Column:
    return _case(status, LIFECYCLE_STAGE, 0)


def text_or_empty(c: Column) -> Column:
    """Text of a value, or '' when null, for messages and references."""
    return F.coalesce(c.cast("string"), F.lit(""))


def ean13_valid(barcode: Column) -> Column:
    """True when the text is exactly 13 ASCII digits with a correct EAN-13 check digit.

    Digits 1..12 are weighted 1,3,1,3,...; the check digit is
    (10 - weighted sum mod 10) mod 10.
    """
    digits = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.substring(barcode, i, 1).cast("int"))
    weighted = F.aggregate(
        F.transform(digits, lambda d, i: d * F.when(i % 2 == 0, F.lit(1)).otherwise(F.lit(3))),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    check = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    shaped = F.coalesce(barcode.rlike(r"^[0-9]{13}\z"), F.lit(False))
    return F.when(shaped, check == F.substring(barcode, 13, 1).cast("int")).otherwise(F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km (R = 6371), rounded half away from zero to 2 decimals."""
    rlat1, rlat2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dlat = rlat2 - rlat1
    dlon = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(dlon / 2), 2)
    km = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
    return F.round(km, 2).cast("decimal(10,2)")
