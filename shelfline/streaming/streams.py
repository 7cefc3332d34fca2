"""Structured Streaming jobs: continuous ledger load and running balances.

Both keep their progress in checkpoint folders, so a restart resumes
where the last committed batch ended. Sinks are ``foreachBatch`` writers into
append-only folders keyed by batch id; a replayed batch writes a new attempt
that readers reconcile (the ledger load skips every ``source_ref`` already
settled, the other sinks keep the latest row per key). No watermark drops
data: late rows are loaded and keep their own business dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import etl, staging
from shelfline.plans.ledger import RUN_SCHEMA, Warehouse, run_etl
from shelfline.sources.readers import stream_table
from shelfline.sources.schemas import FEED_TABLES, SCHEMAS


def run_stream(query_builder, checkpoint: str, available_now: bool, processing_time: str | None):
    w = query_builder.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


# ---------------------------------------------------------------- continuous ledger load


def feed_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four feeds as one stream: a feed name and that feed's row as a struct (others null)."""
    parts = []
    for name in FEED_TABLES:
        s = stream_table(spark, root, name, max_files_per_trigger=max_files_per_trigger)
        cols = [F.lit(name).alias("feed")]
        for other in FEED_TABLES:
            if other == name:
                cols.append(F.struct(*s.columns).alias(other))
            else:
                cols.append(F.lit(None).cast(SCHEMAS[other]).alias(other))
        parts.append(s.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def normalise_batch(batch: DataFrame) -> DataFrame:
    """Stage and normalise one micro-batch of the combined feed stream."""
    def rows(name: str) -> DataFrame:
        return batch.filter(F.col("feed") == name).select(f"{name}.*")

    feeds = etl.StagedFeeds(
        staging.sale_lines_as_sent(rows("till_lines")),
        staging.delivery_lines_as_sent(rows("delivery_lines")),
        staging.stage_reservation_changes(rows("reservations")),
        staging.stage_checkout_items(rows("checkout_lines")),
    )
    return etl.normalise_events(feeds)


def stream_etl(spark: SparkSession, root: str, warehouse: Warehouse, checkpoint: str, masters,
               available_now: bool = True, processing_time: str | None = None,
               max_files_per_trigger: int | None = None):
    """Run the incremental load pass on every micro-batch of the feeds; returns the started query.

    ``masters`` is a source bundle for the static master tables. Each
    non-empty batch is one pass (one audit row) that also retries the
    quarantine; ``source_ref`` idempotency makes replayed batches harmless.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        run_etl(spark, masters, warehouse, trigger=f"stream batch {batch_id}",
                incoming=normalise_batch(batch))

    q = feed_stream(spark, root, max_files_per_trigger).writeStream.foreachBatch(load)
    return run_stream(q, checkpoint, available_now, processing_time)


def retry_quarantine(spark: SparkSession, masters, warehouse: Warehouse) -> int | None:
    """One more pass with no new rows: retries every quarantined row."""
    empty = spark.createDataFrame([], etl.normalise_events(etl.StagedFeeds.from_sources(masters)).schema)
    return run_etl(spark, masters, warehouse, trigger="retry", incoming=empty)


# ---------------------------------------------------------------- running balances


BALANCE_KEY = ["store_code", "product_code"]


def _balances(events: DataFrame) -> DataFrame:
    return events.groupBy(*BALANCE_KEY).agg(
        F.sum("quantity_change").cast("long").alias("in_store"),
        F.sum("reserved_change").cast("long").alias("reserved"),
        F.count(F.lit(1)).alias("event_count"),
        F.max("event_ts").alias("last_event_ts"),
    )


def stream_balances(warehouse: Warehouse, out_path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    """Running shelf and reserved balance per store and product, as passes are committed to the warehouse.

    The stream follows the audit rows of the passes, so events of a failed pass
    never count and an event counts once. A batch adds the events of its passes
    to the balances before it and writes the pairs that they touch under
    ``out_path/batch_id=<n>``; pairs with events that were taken back are summed
    anew. Nothing but these balances is kept.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("etl_run_id"), F.max("etl_run_id")).first()
        if last is None:
            return
        columns = [*BALANCE_KEY, "in_store", "reserved", "event_count", "last_event_ts"]
        new = _balances(warehouse.ledger(after=first - 1).filter(F.col("etl_run_id") <= last))
        if batch_id and first > 1:
            before = latest_by_batch(warehouse.spark, out_path, BALANCE_KEY, before=batch_id).select(*columns)
            anew = warehouse.taken_back(after=first - 1).select(*BALANCE_KEY).distinct()
            summed = _balances(warehouse.ledger().filter(F.col("etl_run_id") <= last).join(anew, BALANCE_KEY, "left_semi"))
            none = anew.join(summed, BALANCE_KEY, "left_anti").select(
                *BALANCE_KEY, *[F.lit(0).cast("long").alias(c) for c in columns[2:5]], F.lit(None).cast("timestamp").alias("last_event_ts"))
            added = before.join(new, BALANCE_KEY, "left_semi").unionByName(new).groupBy(*BALANCE_KEY).agg(
                *[F.sum(c).alias(c) for c in columns[2:5]], F.max("last_event_ts").alias("last_event_ts"))
            new = added.join(anew, BALANCE_KEY, "left_anti").unionByName(summed).unionByName(none)
        new.select(*columns).write.mode("append").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    passes = warehouse.spark.readStream.schema(RUN_SCHEMA).parquet(warehouse.path("etl_runs"))
    return run_stream(passes.writeStream.foreachBatch(add), checkpoint, available_now, processing_time)


def latest_by_batch(spark: SparkSession, out_path: str, key: list[str], before: int | None = None) -> DataFrame:
    """The latest row per key over the batch folders of a streaming sink, or over those before batch ``before``."""
    df = spark.read.option("basePath", out_path).parquet(out_path)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.groupBy(*key).agg(F.max_by(F.struct(*[c for c in df.columns if c not in key]),
                                         F.col("batch_id")).alias("s")).select(*key, "s.*").drop("batch_id")


def current_balances(spark: SparkSession, out_path: str) -> DataFrame:
    """The balance of every store and product with an event."""
    return latest_by_batch(spark, out_path, BALANCE_KEY).filter("event_count > 0")
