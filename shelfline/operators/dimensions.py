"""Dimensions and steward reference data.

Product and store dimensions are type-1: attributes are overwritten in place,
keys never change and nothing is deleted. A load merges the incoming rows
into the previous snapshot (if any) with a null-safe comparison, so only
changed rows count as updates, and new members get keys above the previous
maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.plans.joins import number_rows

PRODUCT_ATTRS = ("product_name", "category", "unit_price")
STORE_ATTRS = ("store_name", "channel", "suburb", "postcode")

ONLINE_STORE_CODE = "ONLINE"
ONLINE_STORE_NAME = "Online store"

DIM_PRODUCT_SCHEMA = "product_key int, product_code string, product_name string, category string, unit_price decimal(10,2)"
DIM_STORE_SCHEMA = "store_key int, store_code string, store_name string, channel string, suburb string, postcode string"


def _attrs_differ(attrs, left: str, right: str) -> Column:
    cond = F.lit(False)
    for a in attrs:
        cond = cond | ~F.col(f"{left}.{a}").eqNullSafe(F.col(f"{right}.{a}"))
    return cond


def merge_type1(previous: DataFrame | None, incoming: DataFrame, key_col: str, code_col: str,
                attrs: tuple[str, ...]) -> DataFrame:
    """Type-1 upsert: keep keys, overwrite changed attributes, add new members, delete nothing.

    Returns the new snapshot with a ``change`` column: 'new', 'updated' or
    'unchanged' (members absent from ``incoming`` are kept as 'unchanged').
    """
    cols = [code_col, *attrs]
    if previous is None:
        fresh = number_rows(incoming.select(*cols), [code_col], key_col)
        return fresh.select(F.col(key_col).cast("int").alias(key_col), *cols, F.lit("new").alias("change"))
    prev = previous.select(key_col, *cols).alias("p")
    inc = incoming.select(*cols).alias("i")
    joined = prev.join(inc, F.col(f"p.{code_col}") == F.col(f"i.{code_col}"), "full_outer")
    kept = joined.filter(F.col(f"p.{code_col}").isNotNull()).select(
        F.col(f"p.{key_col}").alias(key_col),
        F.col(f"p.{code_col}").alias(code_col),
        *[F.when(F.col(f"i.{code_col}").isNotNull(), F.col(f"i.{a}")).otherwise(F.col(f"p.{a}")).alias(a)
          for a in attrs],
        F.when(F.col(f"i.{code_col}").isNotNull() & _attrs_differ(attrs, "p", "i"), F.lit("updated"))
        .otherwise(F.lit("unchanged")).alias("change"),
    )
    added = joined.filter(F.col(f"p.{code_col}").isNull()).select(
        F.col(f"i.{code_col}").alias(code_col), *[F.col(f"i.{a}").alias(a) for a in attrs]
    )
    top = previous.agg(F.max(key_col)).first()[0] or 0
    added = number_rows(added, [code_col], key_col, start=int(top)).select(
        F.col(key_col).cast("int").alias(key_col), *cols, F.lit("new").alias("change")
    )
    return kept.unionByName(added)


def product_rows(item_allow_list: DataFrame, shelf_products: DataFrame) -> DataFrame:
    """Listed catalogue items with their current store attributes, as dimension rows."""
    listed = item_allow_list.select("item_no").distinct()
    return shelf_products.join(listed, "item_no", "left_semi").select(
        F.col("item_no").alias("product_code"),
        F.col("description").alias("product_name"),
        "category",
        F.col("shelf_price").alias("unit_price"),
    )


def load_dim_product(item_allow_list: DataFrame, shelf_products: DataFrame,
                     previous: DataFrame | None = None) -> DataFrame:
    """Product dimension: every item both allow-listed and in the store catalogue."""
    return merge_type1(previous, product_rows(item_allow_list, shelf_products), "product_key",
                       "product_code", PRODUCT_ATTRS)


def store_rows(store_code_map: DataFrame, store_master: DataFrame) -> DataFrame:
    """Physical stores with a STORE mapping to a known store, plus the online channel member."""
    mapped = store_code_map.filter(F.col("source_system") == "STORE").select(
        "store_code", F.col("source_code").alias("store_no")
    )
    physical = mapped.join(F.broadcast(store_master.select("store_no", "store_name", "suburb", "postcode")),
                           "store_no", "inner")
    physical = physical.groupBy("store_code").agg(
        F.min_by(F.struct("store_name", "suburb", "postcode"), F.col("store_no")).alias("s")
    ).select(
        "store_code", F.col("s.store_name").alias("store_name"), F.lit("physical").alias("channel"),
        F.col("s.suburb").alias("suburb"), F.col("s.postcode").alias("postcode"),
    )
    online = store_code_map.sparkSession.createDataFrame(
        [(ONLINE_STORE_CODE, ONLINE_STORE_NAME, "online", None, None)],
        "store_code string, store_name string, channel string, suburb string, postcode string",
    )
    return physical.unionByName(online)


def load_dim_store(store_code_map: DataFrame, store_master: DataFrame,
                   previous: DataFrame | None = None) -> DataFrame:
    """Store dimension: mapped physical stores and one 'ONLINE' channel member."""
    return merge_type1(previous, store_rows(store_code_map, store_master), "store_key", "store_code",
                       STORE_ATTRS)


def physical_stores(dim_store: DataFrame) -> DataFrame:
    return dim_store.filter(F.col("channel") == "physical")


def build_dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2035-12-31") -> DataFrame:
    """Calendar dimension: one row per day with names, ISO week, weekend flag, quarter and year."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("full_date")
    )
    return days.select(
        (F.year("full_date") * 10000 + F.month("full_date") * 100 + F.dayofmonth("full_date")).alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").alias("day_of_month"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        (F.weekday("full_date") >= 5).alias("is_weekend"),
        F.weekofyear("full_date").alias("week_of_year"),
        F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
    )


def approve_items(requests: DataFrame, shelf_products: DataFrame, item_allow_list: DataFrame,
                  approved_at: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Decide allow-list requests and extend the list.

    ``requests`` has item_no and added_by. Returns (decisions, new allow-list):
    'added' for catalogue items not yet listed, 'already listed', or
    'unknown item' for codes missing from the store catalogue.
    """
    req = requests.groupBy("item_no").agg(F.min("added_by").alias("added_by"))
    listed = item_allow_list.select("item_no").distinct().withColumn("_listed", F.lit(True))
    known = shelf_products.select("item_no").distinct().withColumn("_known", F.lit(True))
    decided = req.join(listed, "item_no", "left").join(known, "item_no", "left").select(
        "item_no", "added_by",
        F.when(F.col("_listed").isNotNull(), F.lit("already listed"))
        .when(F.col("_known").isNotNull(), F.lit("added"))
        .otherwise(F.lit("unknown item")).alias("decision"),
    )
    when_added = approved_at if approved_at is not None else F.current_timestamp()
    added = decided.filter(F.col("decision") == "added").select(
        "item_no", "added_by", when_added.cast("timestamp").alias("added_at")
    )
    new_list = item_allow_list.select("item_no", "added_by", "added_at").unionByName(added)
    return decided.select("item_no", "decision"), new_list


def item_catalogue(shelf_products: DataFrame, web_catalogue: DataFrame, item_allow_list: DataFrame) -> DataFrame:
    """Each store catalogue item beside its web attributes and allow-list status."""
    web = web_catalogue.select("item_no", F.col("title").alias("web_title"), "web_price",
                               F.lit(True).alias("_web"))
    listed = item_allow_list.select("item_no").distinct().withColumn("_listed", F.lit(True))
    return shelf_products.join(web, "item_no", "left").join(listed, "item_no", "left").select(
        "item_no", "description", "category", "shelf_price", "web_title", "web_price",
        F.col("_web").isNotNull().alias("sold_online"),
        F.col("_listed").isNotNull().alias("on_product_list"),
    )


def store_code_matrix(dim_store: DataFrame, store_code_map: DataFrame) -> DataFrame:
    """One row per physical store with its code in each source system (largest if several)."""
    stores = physical_stores(dim_store).select("store_code", "store_name")
    x = store_code_map.select("store_code", "source_system", "source_code")
    joined = stores.join(x, "store_code", "left")

    def pick(system: str) -> Column:
        return F.max(F.when(F.col("source_system") == system, F.col("source_code")))

    return joined.groupBy("store_code", "store_name").agg(
        pick("STORE").alias("store_system_code"),
        pick("SUPPLY").alias("supply_code"),
        pick("ONLINE").alias("online_code"),
    )
