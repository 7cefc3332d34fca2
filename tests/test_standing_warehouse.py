"""Jobs and reports on a warehouse that the session names."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfline.jobs import loading, reporting
from shelfline.plans.ledger import WAREHOUSE_SETTING, Warehouse


@pytest.fixture()
def warehouse(spark):
    wh = Warehouse.fresh(spark, "test")
    yield wh
    spark.conf.unset(WAREHOUSE_SETTING)


def test_reports_on_the_stored_ledger_equal_those_from_the_feeds(spark, sf_small, warehouse):
    reports = (reporting.current_stock_by_store, reporting.website_refresh_load)
    expected = [sorted(map(str, r(spark, sf_small).collect())) for r in reports]
    keys = {r.product_code: r.product_key for r in loading.load_dim_product(spark, sf_small).collect()}
    spark.conf.set(WAREHOUSE_SETTING, warehouse.root)
    loaded = loading.ledger_load(spark, sf_small).count()
    assert loading.ledger_load(spark, sf_small).count() == loaded > 0
    files = reporting.ReportContext(spark, sf_small).ledger.inputFiles()
    assert files and all(os.path.basename(warehouse.root) in f for f in files)
    for _ in range(2):  # the second time, all refreshes are there already
        assert [sorted(map(str, r(spark, sf_small).collect())) for r in reports] == expected
    assert {r.product_code: r.product_key for r in loading.load_dim_product(spark, sf_small).collect()} == keys


def test_new_members_get_new_keys(spark, sf_small, warehouse):
    """An item listed later takes a key above all others, even if its code comes first."""
    spark.conf.set(WAREHOUSE_SETTING, warehouse.root)
    all_members = loading.load_dim_product(spark, sf_small).drop("product_key")
    first = all_members.agg(F.min("product_code")).first()[0]
    old = all_members.filter(F.col("product_code") != first).withColumn("product_key", F.row_number().over(Window.orderBy("product_name", "product_code")) + 5)
    old = old.select("product_key", *all_members.columns).coalesce(1)
    old.write.parquet(warehouse.path("dim_product", "t1"))
    spark.sql("select 1 etl_run_id, 't1' run, 0L max_event_id").write.parquet(warehouse.path("etl_runs", "t1"))
    keys = {r.product_code: r.product_key for r in loading.load_dim_product(spark, sf_small).collect()}
    stored = {r.product_code: r.product_key for r in warehouse.dimension("dim_product").collect()}
    assert keys == stored | {first: max(stored.values()) + 1}
