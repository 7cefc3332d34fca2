"""The warehouse and its incremental load pass.

A :class:`Warehouse` is a folder of append-only Parquet tables:

``ledger/run=<token>/business_date=<d>/``
    signed stock events with their ``event_id`` (load order across all passes);
``settled/run=<token>/part=<p>/``
    what became of the rows of a pass; those loaded or skipped are settled. Rows of
    neighbouring transactions share a part, so a pass looks only into the parts
    that its new rows fall in;
``quarantine/run=<token>/``
    all rows that are still rejected after the pass, as normalised, so they can be
    retried even when the stream that carried them will not resend them;
``withdrawn/run=<token>/``
    rows that a pass took back, because the supplier order they were booked
    under turned out to belong to an earlier delivery;
``dim_product/run=<token>/``, ``dim_store/run=<token>/``
    the dimension members that a pass added or changed (type 1);
``merges/run=<token>/``
    which folders of settled rows a merged folder replaces;
``etl_runs/run=<token>/``
    the run audit (run id, token, counts, largest event id). It is written
    last, so it is the commit record: readers see only attempts with an
    audit row, and a pass that dies half way - or a replayed streaming batch
    that retries it - leaves an orphan folder nobody reads. Every attempt
    writes under a fresh token, so no path is ever overwritten.

:func:`run_etl` retries every quarantined row, loads each ``source_ref`` at
most once across passes, and does nothing (and logs no run) when no row is
waiting.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.codes import reserved_delta, shelf_delta
from shelfline.functions.timefns import DEFAULT_TZ, local_date
from shelfline.operators import dimensions as dims
from shelfline.operators import etl, staging
from shelfline.plans.joins import checkpoint_dir, free_shuffles
from shelfline.sources.schemas import FEED_TABLES

OUTCOME_COLUMNS = [*etl.EVENT_COLUMNS, "delivery_no", "load_status", "note"]

# File schemas of the warehouse tables (partition columns last), so empty passes read back cleanly.
LEDGER_SCHEMA = ("source_ref string, event_type string, product_code string, store_code string, "
                 "pickup_store_code string, event_ts timestamp, arrival_ts timestamp, units int, "
                 "quantity_change int, reserved_change int, order_ref string, source_system string, "
                 "stg_table string, stage int, event_id bigint, business_date date")
OUTCOME_SCHEMA = ("source_ref string, stg_table string, source_system string, event_type string, "
                  "skip_reason string, store_source_code string, pickup_source_code string, item_no string, "
                  "units int, event_ts timestamp, order_ref string, arrival_ts timestamp, stage int, "
                  "delivery_no bigint, load_status string, note string, etl_run_id int")
RUN_SCHEMA = ("etl_run_id int, run string, trigger_source string, started_at timestamp, finished_at timestamp, "
              "rows_read bigint, rows_loaded bigint, rows_rejected bigint, rows_skipped bigint, "
              "max_event_id bigint, starts array<bigint>")
MERGE_SCHEMA = "run string, level int, replaces array<string>"
TABLE_SCHEMAS = {
    "ledger": LEDGER_SCHEMA,
    "withdrawn": "source_ref string",
    "dim_product": dims.DIM_PRODUCT_SCHEMA,
    "dim_store": dims.DIM_STORE_SCHEMA,
}

#: Session setting that names the folder of a standing warehouse. Jobs add to it, and reports read its ledger.
WAREHOUSE_SETTING = "spark.shelfline.warehouse"
#: Low bits of a stored event id, which hold a row's place in its task.
TASK_BITS = 33
#: How the tables of rows are stored. References, instants and event ids hardly repeat: a dictionary of them takes longer
#: to build than all else that a pass writes, while their differences to the row before are small.
STORAGE = {"compression": "zstd", "parquet.writer.version": "v2",
           **{f"parquet.enable.dictionary#{c}": "false" for c in ("source_ref", "event_ts", "arrival_ts", "event_id")}}
#: How references of till receipts begin.
RECEIPT = "STORE:receipt "
#: Parts that settled rows are split into.
PARTS = 256
#: Rows that one task sorts: few enough for its memory, however many a pass handles, so that none are spilled to disk.
TASK_ROWS = 200_000
#: Unlisted items that are few enough to send to every task.
SENT_ITEMS = 100_000
#: Folders of settled rows that are merged into one of the next level.
MERGED_RUNS = 16


def transaction_of(source_ref: Column) -> Column:
    """The receipt, supplier order, web order or checkout attempt that a reference belongs to."""
    return F.regexp_extract(source_ref, "^(.*?) (?:line|item) ", 1)


def part_of(source_ref: Column) -> Column:
    """The part of the settled rows that holds a reference: a thousand neighbouring transactions share one.

    Till receipts, by far the most rows, are cut without regular expressions.
    """
    thousand = F.regexp_replace(transaction_of(source_ref), r"\d{1,3}$", "")
    receipt = F.substring_index(source_ref, " line ", 1)
    long_number = source_ref.startswith(RECEIPT) & (F.length(receipt) > len(RECEIPT) + 4)
    cut = F.when(long_number, F.substring(receipt, F.lit(1), F.length(receipt) - 3)).otherwise(thousand)
    return F.pmod(F.xxhash64(cut), F.lit(PARTS)).cast("int")


class Warehouse:
    """Paths and committed views of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse folder under the cluster's shared checkpoint folder."""
        return cls(spark, os.path.join(checkpoint_dir(spark), f"shelfline-{name}-{uuid.uuid4().hex}"))

    @classmethod
    def stored(cls, spark: SparkSession) -> "Warehouse | None":
        """The warehouse that the session names in ``spark.shelfline.warehouse``, if it does."""
        folder = spark.conf.get(WAREHOUSE_SETTING, None)
        return cls(spark, folder) if folder else None

    def path(self, table: str, token: str | None = None) -> str:
        base = f"{self.root}/{table}"
        return base if token is None else f"{base}/run={token}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(table))
        return p.getFileSystem(conf).exists(p)

    def _records(self, table: str, schema: str) -> DataFrame:
        if not self._exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def runs(self) -> DataFrame:
        """Committed pass audit rows."""
        return self._records("etl_runs", RUN_SCHEMA)

    def run_state(self) -> tuple[dict[str, int], int]:
        """Committed attempts (token -> run id) and the largest event id so far; one row per pass."""
        rows = self.runs().select("etl_run_id", "run", "max_event_id").collect()
        tokens = {r["run"]: r["etl_run_id"] for r in rows}
        top = max((r["max_event_id"] or 0 for r in rows), default=0)
        return tokens, int(top)

    def _committed(self, table: str, after: int = 0) -> DataFrame | None:
        """Rows of the committed passes above ``after``, tagged with their run id (the token map is one row per pass)."""
        tokens = [token for token, run_id in self.run_state()[0].items() if run_id > after]
        if not tokens or not self._exists(table):
            return None
        reader = self.spark.read.option("basePath", self.path(table)).schema(TABLE_SCHEMAS[table] + ", run string")
        rows = reader.parquet(self.path(table))
        if after:
            rows = rows.filter(F.col("run").isin(tokens))
        rows = rows.join(F.broadcast(self.runs().select("run", "etl_run_id", "starts")), "run", "inner")
        if table == "ledger":
            # Passes without ``starts`` stored their event ids as they are.
            start = F.get("starts", F.shiftright("event_id", TASK_BITS).cast("int"))
            place = F.col("event_id").bitwiseAND(F.lit((1 << TASK_BITS) - 1))
            rows = rows.withColumn("event_id", F.when(F.col("starts").isNull(), F.col("event_id")).otherwise(start + place + 1))
        return rows.drop("run", "starts")

    def _valid(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those that a later pass took back."""
        taken_back = self._committed("withdrawn")
        if taken_back is None:
            return rows
        until = taken_back.groupBy("source_ref").agg(F.max("etl_run_id").alias("_until"))
        return rows.join(until, "source_ref", "left").filter("_until is null or etl_run_id >= _until").drop("_until")

    def ledger(self, after: int = 0) -> DataFrame:
        """Stock events; with ``after``, only those of later passes."""
        df = self._committed("ledger", after)
        if df is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA + ", etl_run_id int")
        return self._valid(df)

    def taken_back(self, after: int) -> DataFrame:
        """Stock events that passes above ``after`` took back."""
        refs, events = self._committed("withdrawn", after), self._committed("ledger")
        if refs is None or events is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        until = refs.groupBy("source_ref").agg(F.max("etl_run_id").alias("_until"))
        return events.join(until, "source_ref").filter("etl_run_id < _until").drop("_until", "etl_run_id")

    def settled_folders(self) -> dict[str, int]:
        """Folders of settled rows in use, and how often each has been merged."""
        folders = dict.fromkeys(self.run_state()[0], 0)
        for merge in self._records("merges", MERGE_SCHEMA).orderBy("level").collect():
            if all(x in folders for x in merge.replaces):
                folders = {x: level for x, level in folders.items() if x not in merge.replaces} | {merge.run: merge.level}
        return folders

    def outcomes(self, folders: list[str]) -> DataFrame:
        """What became of each row of some passes, with the stores it was booked for."""
        schema = OUTCOME_SCHEMA + ", store_code string, pickup_store_code string, run string, part int"
        reader = self.spark.read.option("basePath", self.path("settled")).schema(schema)
        return reader.parquet(*(self.path("settled", x) for x in folders)).drop("run")

    def _settled_in(self, folders: list[str], parts: list[int] | None = None) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA + ", part int")
        rows = self.outcomes(folders).filter("load_status <> 'rejected'").drop("store_code", "pickup_store_code")
        return rows if parts is None or len(parts) == PARTS else rows.filter(F.col("part").isin(parts))

    def discard(self, table: str, token: str) -> None:
        """Delete what an attempt wrote before it turned out to have nothing to do."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(table, token))
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def settled(self, parts: list[int] | None = None) -> DataFrame:
        """Rows that were loaded or skipped, each ``source_ref`` once; with ``parts``, only those are read."""
        return self._valid(self._settled_in(list(self.settled_folders()), parts))

    def quarantine(self, run_id: int | None = None) -> DataFrame:
        """Rows that are rejected as of the latest pass, or as of pass ``run_id``."""
        tokens = {i: token for token, i in self.run_state()[0].items()}
        if not tokens:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(self.path("quarantine", tokens[run_id or max(tokens)]))

    def current_outcomes(self) -> DataFrame:
        """The outcome of every staged row: loaded, skipped or rejected."""
        return self.settled().drop("part").unionByName(self.quarantine())

    def append(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Add the rows whose ``key`` the table doesn't hold yet, and return the whole table."""
        if self._exists(table):
            rows = rows.join(self.spark.read.parquet(self.path(table)).select(key).distinct(), key, "left_anti").select(rows.columns)
        rows.write.mode("append").parquet(self.path(table))
        return self.spark.read.schema(rows.schema).parquet(self.path(table))

    def update(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Write the rows that are new or differ from the last ones under their ``key``, and return the latest of each."""
        edition = 1
        if self._exists(table):
            edition += self.spark.read.parquet(self.path(table)).agg(F.max("edition")).first()[0] or 0
            held = self._latest(table, key).alias("h")
            same = [F.col(f"r.{c}").eqNullSafe(F.col(f"h.{c}")) for c in rows.columns if c != key]
            rows = rows.alias("r").join(held, [F.col(f"r.{key}") == F.col(f"h.{key}"), *same], "left_anti")
        rows.withColumn("edition", F.lit(edition)).write.mode("append").parquet(self.path(table))
        return self._latest(table, key).select(rows.columns)

    def _latest(self, table: str, key: str) -> DataFrame:
        changes = self.spark.read.parquet(self.path(table))
        return changes.groupBy(key).agg(F.max_by(F.struct(*[c for c in changes.columns if c != key]), "edition").alias("m")).select(key, "m.*")

    def dimension(self, table: str) -> DataFrame | None:
        """The members of a dimension, each as last changed."""
        changes = self._committed(table)
        if changes is None:
            return None
        code = {"dim_product": "product_code", "dim_store": "store_code"}[table]
        columns = [c for c in changes.columns if c != "etl_run_id"]
        latest = changes.groupBy(code).agg(F.max_by(F.struct(*columns), "etl_run_id").alias("m"))
        return latest.select("m.*")

    def merge_settled(self) -> None:
        """Merge small folders of settled rows, so that their number follows the logarithm of the number of passes.

        The folders that a merged one replaces stay, for readers that began before.
        """
        folders = self.settled_folders()
        for level in sorted(set(folders.values())):
            small = [x for x, own in folders.items() if own == level]
            if len(small) >= MERGED_RUNS:
                token = uuid.uuid4().hex
                _write_by("part", self._settled_in(small), self.path("settled", token))
                merge = self.spark.createDataFrame([(token, level + 1, small)], MERGE_SCHEMA)
                merge.coalesce(1).write.parquet(self.path("merges", token))
                return


def _write_by(column: str, rows: DataFrame, path: str) -> None:
    """Write rows in a folder for each value of ``column``: few files each, and several only where there are many rows."""
    rows.hint("rebalance", column).write.partitionBy(column).options(**STORAGE).parquet(path)


def _tasks(rows: int) -> int:
    return rows // TASK_ROWS + 1


def _first_of_each(rows: DataFrame, tasks: int, known: DataFrame | None = None) -> DataFrame:
    """One row for each ``source_ref`` that isn't ``known``: of the lowest ``level``, the first to arrive.

    Everything is dealt out once. A task gets neighbouring parts, or a share of
    one large part, which also puts the rows as they will be stored.
    """
    columns = [c for c in rows.columns if c not in ("part", "source_ref", "level")]
    if known is not None:
        rows = rows.unionByName(known.select("part", "source_ref", F.lit(0).alias("level")), allowMissingColumns=True)
    within = F.pmod(F.xxhash64("source_ref"), F.lit(1 << 16)) / F.lit(1 << 16)
    rows = rows.withColumn("task", F.floor((F.col("part") + within) * F.lit(tasks) / F.lit(PARTS)).cast("int"))
    first = staging.first_rows(rows.repartitionById(tasks, "task"), ["part", "source_ref", "task"], F.col("level"), F.col("arrival_ts").asc_nulls_last())
    return first.filter("level > 0").select("part", "source_ref", *columns)


def _unlisted_items(warehouse: Warehouse, items: DataFrame, masters: etl.Masters) -> tuple[int, DataFrame]:
    """The number of rows that may have to be handled, and those of their items that aren't both listed and in the product dimension.

    ``items`` has the item of each new row; the quarantined ones are added.
    Nearly all events are of listed items. With only the others to look up, all events can stay where they are,
    however long the list is.
    """
    checkpoint_dir(warehouse.spark)
    waiting = items.select("item_no").unionByName(warehouse.quarantine().select("item_no"))
    counted = waiting.groupBy(F.col("item_no").alias("_item")).count().join(etl.item_lookup(masters), "_item", "left").select(
        "_item", "count", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("_l", "_d")]).checkpoint(eager=True)
    known = F.col("_l") & F.col("_d")
    rows, others = counted.agg(F.sum("count"), F.count_if(~known)).first()
    unlisted = counted.filter(~known).drop("count")
    return rows or 0, F.broadcast(unlisted) if others <= SENT_ITEMS else unlisted


def pending_events(warehouse: Warehouse, incoming: DataFrame, waiting: int) -> tuple[DataFrame, DataFrame | None]:
    """What a pass has to handle, and the rows it takes back (None if there are none).

    These are the new normalised rows that are not yet settled, and every
    quarantined row. A supplier order belongs to the delivery with the smallest
    number, in whatever order deliveries arrive: rows of a later delivery under
    the same order are refused, and those already booked are taken back.
    ``waiting`` is the number of all these rows, settled ones included.
    """
    part = part_of(F.col("source_ref")).alias("part")
    incoming = incoming.select("*", part, F.lit(1).alias("level"))
    if not warehouse.run_state()[0]:
        return _first_of_each(incoming, _tasks(waiting)), None
    checkpoint_dir(warehouse.spark)
    parts = [r["part"] for r in incoming.select("part").distinct().collect()]
    settled = warehouse.settled(parts).select("part", "source_ref", "delivery_no")
    quarantine = warehouse.quarantine().select(*etl.EVENT_COLUMNS, "delivery_no", part, F.lit(2).alias("level"))

    # Only deliveries can lose their order, so they alone are compared by order.
    order = transaction_of(F.col("source_ref")).alias("order")
    delivered = F.col("delivery_no").isNotNull()
    booked = settled.select("source_ref", "delivery_no").unionByName(quarantine.select("source_ref", "delivery_no")).filter(delivered)
    owners = booked.groupBy(order).agg(F.min("delivery_no").alias("owner"))
    deliveries = incoming.filter(delivered).withColumn("order", order).join(owners, "order", "left")
    lost = deliveries.filter("delivery_no < owner").select("order").distinct().checkpoint(eager=True)
    new = incoming.filter(~delivered).unionByName(deliveries.filter("owner is null or delivery_no <= owner").drop("order", "owner"))
    taken_back = None
    if not lost.isEmpty():
        of_lost = settled.filter(delivered).withColumn("order", order)
        taken_back = of_lost.join(lost, "order", "left_semi").select("source_ref").checkpoint(eager=True)
        settled = settled.filter(~delivered).unionByName(of_lost.join(lost, "order", "left_anti").drop("order"))
        quarantine = quarantine.withColumn("order", order).join(lost, "order", "left_anti").drop("order")
    # Earlier passes read every settled row, and each part holds about as many.
    read = warehouse.runs().agg(F.sum("rows_read")).first()[0]
    tasks = _tasks(waiting + read * len(parts) // PARTS)
    return _first_of_each(new.unionByName(quarantine), tasks, settled), taken_back


def run_etl(spark: SparkSession, tables, warehouse: Warehouse, trigger: str = "manual",
            tz: str = DEFAULT_TZ, incoming: DataFrame | None = None) -> int | None:
    """One incremental load pass. Returns the new run id, or None when no row was waiting.

    ``incoming`` is the normalised feed rows to consider (by default all four
    feeds of ``tables``), copies included; master data always comes from ``tables``.
    """
    free_shuffles(spark)
    items = incoming
    if incoming is None:
        # Read from the feeds as they are, which spares staging them once more.
        items = reduce(DataFrame.unionByName, (tables[name].select("item_no") for name in FEED_TABLES))
        incoming = etl.normalise_events(etl.StagedFeeds.as_sent(tables))
    masters = etl.Masters.from_sources(tables)
    waiting, unlisted = _unlisted_items(warehouse, items, masters)
    pending, taken_back = pending_events(warehouse, incoming.select(*etl.EVENT_COLUMNS, "delivery_no"), waiting)
    tokens, top_event = warehouse.run_state()
    run_id = (max(tokens.values()) + 1) if tokens else 1
    token = uuid.uuid4().hex
    started = spark.range(1).select(F.current_timestamp()).first()[0]

    # Validation needs only dimension membership, so it runs against the incoming dimension rows. Its outcome is
    # stored first; the ledger and the quarantine are made from what was stored.
    validated = etl.validate_events(etl.conform_events(pending, masters, tz, keep=("delivery_no", "part"), unlisted=unlisted))
    validated.select(*etl.EVENT_COLUMNS, "delivery_no", *etl.status_columns(), "store_code", "pickup_store_code", F.lit(run_id).alias("etl_run_id"),
                     "part").write.partitionBy("part").options(**STORAGE).parquet(warehouse.path("settled", token))
    outcomes = warehouse.outcomes([token])
    rows = {r["load_status"]: r["count"] for r in outcomes.groupBy("load_status").count().collect()}
    if not rows:
        warehouse.discard("settled", token)
        return None

    loaded, rejected, skipped = (rows.get(status, 0) for status in ("loaded", "rejected", "skipped"))

    # Dimensions are refreshed on every pass that has work; keys of existing members never change.
    dim_product = dims.load_dim_product(tables["item_allow_list"], tables["shelf_products"],
                                        warehouse.dimension("dim_product"))
    dim_store = dims.load_dim_store(tables["store_code_map"], tables["store_master"],
                                    warehouse.dimension("dim_store"))
    for name, members in (("dim_product", dim_product), ("dim_store", dim_store)):
        members.filter("change <> 'unchanged'").drop("change").write.parquet(warehouse.path(name, token))
    if taken_back is not None:
        taken_back.write.parquet(warehouse.path("withdrawn", token))

    outcomes.filter("load_status = 'rejected'").select(*OUTCOME_COLUMNS, "etl_run_id").write.options(**STORAGE).parquet(
        warehouse.path("quarantine", token))
    starts = _write_ledger(outcomes.filter("load_status = 'loaded'"), warehouse.path("ledger", token), top_event, tz, _tasks(loaded))

    audit = spark.range(1).select(
        F.lit(run_id).alias("etl_run_id"), F.lit(token).alias("run"), F.lit(trigger).alias("trigger_source"),
        F.lit(started).cast("timestamp").alias("started_at"), F.current_timestamp().alias("finished_at"),
        *[F.lit(n).cast("long").alias(name) for name, n in (
            ("rows_read", sum(rows.values())), ("rows_loaded", loaded), ("rows_rejected", rejected), ("rows_skipped", skipped),
            ("max_event_id", top_event + loaded))],
        F.lit(starts).cast("array<bigint>").alias("starts"))
    # The audit row is the commit record, written last.
    audit.coalesce(1).write.parquet(warehouse.path("etl_runs", token))
    warehouse.merge_settled()
    return run_id


def _write_ledger(loaded: DataFrame, path: str, top_event: int, tz: str, tasks: int) -> list[int]:
    """Write loaded rows as stock events in load order, and return the event id that each task's rows follow.

    A row is stored with its task and its place there. Readers add the start of
    the task, so no row has to wait for the number of rows before it.
    """
    order = etl.load_order()
    ordered = loaded.select(
        "source_ref", "event_type", "item_no", "store_code", "pickup_store_code", "event_ts", "arrival_ts", "units", "order_ref",
        "source_system", "stg_table", "stage").repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    event = F.col("event_type"), F.col("units")
    ordered.select(
        "source_ref", "event_type", F.col("item_no").alias("product_code"), "store_code", "pickup_store_code", "event_ts", "arrival_ts", "units",
        shelf_delta(*event).alias("quantity_change"), reserved_delta(*event).alias("reserved_change"), "order_ref", "source_system",
        "stg_table", "stage", F.monotonically_increasing_id().alias("event_id"), local_date(F.col("event_ts"), tz).alias("business_date"),
    ).write.partitionBy("business_date").options(**STORAGE).parquet(path)
    task = F.shiftright("event_id", TASK_BITS).cast("int").alias("task")
    counts = {r["task"]: r["count"] for r in loaded.sparkSession.read.schema(LEDGER_SCHEMA).parquet(path).groupBy(task).count().collect()}
    return [top_event, *(top_event + n for n in accumulate(counts.get(i, 0) for i in range(max(counts, default=0))))]
