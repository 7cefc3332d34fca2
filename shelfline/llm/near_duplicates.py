"""Near-duplicate groups of documents by SuperMinHash signatures, banding and verification.

SuperMinHash (Ertl, 2017) lets every shingle visit the signature's registers in
a random order of its own and offers the register visited at step ``j`` the
value ``j`` plus a random fraction. The registers of one signature are thus
filled by correlated ranks, which lowers the variance of the estimate, and a
text stops as soon as no register can still improve.

Steps: equal shingle sets collapse to one; signatures are cut into bands; sets
that share a band are compared in full; confirmed links are grouped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.components import connect
from shelfline.llm.frames import map_batches, settle
from shelfline.llm.words import SPACED_LOWER, Words, hash_words, mix, ngrams, run_hash, text_groups

BANDS = 36
ROWS = 5
#: Sets in a band up to which they are compared as pairs, and in a block of a larger band.
FEW, BLOCK = 16, 512
_U64 = np.uint64
_FRACTION_BITS = _U64(48)
_FRACTION = _U64((1 << 48) - 1)


def shingle_set(words: Words, runs: np.ndarray, i: int, width: int) -> np.ndarray:
    """Distinct shingles of text ``i``; a shorter text is one shingle, an empty one has none."""
    a, b = words.first[i], words.first[i + 1]
    if b - a >= width:
        return np.unique(runs[a:b - width + 1])
    return np.array([run_hash(words.hashes[a:b])], dtype=_U64) if b > a else np.zeros(0, _U64)


def super_min_hash(items: np.ndarray, first: np.ndarray, registers: int) -> np.ndarray:
    """Signatures (one row a text) of the sets ``items[first[i]:first[i + 1]]``, all non-empty."""
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    best = np.full((len(sizes), registers), np.iinfo(_U64).max, dtype=_U64)
    flat = best.reshape(-1)
    order = np.tile(np.arange(registers, dtype=np.uint8 if registers <= 256 else np.uint32), (len(items), 1))
    for step in range(registers):
        random = mix(items + _U64((step + 1) * 0xD1342543DE82EF95 % 2**64))
        pick = step + (random >> _FRACTION_BITS).astype(np.int64) % (registers - step)
        row = np.arange(len(items))
        register = order[row, pick]
        order[row, pick] = order[:, step]
        np.minimum.at(flat, owner * registers + register, (_U64(step) << _FRACTION_BITS) | (random & _FRACTION))
        # A later step offers at least step + 1, so a text whose registers all hold less is done.
        going = (best.max(axis=1) >> _FRACTION_BITS) > step
        if not going.any():
            break
        if not going.all():
            stay = going[owner]
            items, owner, order = items[stay], owner[stay], order[stay]
    return best


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    keys = np.zeros((len(signatures), BANDS), dtype=_U64) + np.arange(1, BANDS + 1, dtype=_U64)
    for r in range(ROWS):
        keys = mix(keys + signatures[:, r::ROWS][:, :BANDS])
    return keys


def _set_name(items: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set of shingles."""
    return int(mix(items).sum(dtype=_U64)), int(mix(items ^ _U64(0x5851F42D4C957F2D)).sum(dtype=_U64))


def _longs(values: np.ndarray | list) -> pa.Array:
    return pa.array(np.asarray(values, dtype=_U64).view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), _longs(np.concatenate(arrays) if arrays else np.zeros(0, _U64)))


#: Bits in one row of an id filter, and the most bits of all its rows together.
FILTER_ROW, FILTER_BITS = 32_768, 1 << 28


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits that are set for every id of a one-column frame; at most 32 MB.

    It spares shuffling texts that a later exact join would drop. Bits may also
    be set for other ids, the more the fuller it gets.
    """
    bits = min(FILTER_BITS, (16 * ids.count() // FILTER_ROW + 1) * FILTER_ROW)
    place = F.pmod(F.coalesce(ids[0], F.lit(-1)), F.lit(bits))
    rows = ids.select(F.floor(place / FILTER_ROW).alias("row"), (place % FILTER_ROW).alias("bit")).groupBy("row").agg(
        F.bitmap_construct_agg("bit").alias("bits")).collect()
    out = np.zeros((bits // FILTER_ROW, FILTER_ROW // 8), np.uint8)
    for row, found in rows:
        out[row] = np.frombuffer(found, np.uint8)
    return out.reshape(-1)


def _among(ids: pa.Array, bits: np.ndarray) -> pa.Array:
    place = ids.fill_null(-1).to_numpy(zero_copy_only=False) % (8 * len(bits))
    return pa.array((bits[place >> 3] >> (place & 7)) & 1 == 1)


def _shingled(width: int, signed: bool, among: Broadcast | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: its set's name and size, and the signature's band keys (``signed``) or the whole set.

    ``among`` may hold an id filter, for the texts to take.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if among is not None:
                batch = batch.filter(_among(batch.column(0), among.value))
            ids = batch.column(0)
            for texts in text_groups(batch.column(1)):
                words = hash_words(texts, SPACED_LOWER)
                runs = ngrams(words.hashes, width)
                sets = [shingle_set(words, runs, i, width) for i in range(texts.hi - texts.lo)]
                names = [_set_name(s) for s in sets]
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                if signed:
                    lists = np.zeros((len(sets), BANDS), dtype=_U64)
                    full = np.flatnonzero(sizes)
                    if full.size:
                        first = np.concatenate([[0], np.cumsum(sizes[full])])
                        lists[full] = _band_keys(super_min_hash(np.concatenate(sets), first, BANDS * ROWS))
                    sets = list(lists)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(texts.lo, texts.hi - texts.lo), _longs([a for a, _ in names]),
                     _longs([b for _, b in names]), pa.array(sizes), _lists(sets)],
                    names=["id", "set_a", "set_b", "n", "hashes"])

    return run


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every two sets, by a product of 0/1 matrices over the members that several have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        own = slice(*np.searchsorted(column, [low, low + 4096]))
        part = np.zeros((len(sets), 4096), np.float32)
        part[owner[own], column[own] - low] = 1
        out += part @ part.T
    return out.astype(np.int64)


def _links_within(least_percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between different groups among the sets of one table."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, root = table.column("node").to_numpy(), table.column("root").to_numpy()
        sets = [np.asarray(x.values) for x in table.column("set").combine_chunks()]
        size, common = np.array([len(x) for x in sets]), overlaps(sets)
        alike = 100 * common >= least_percent * (size[:, None] + size - common)
        a, b = np.nonzero(alike & (root[:, None] < root))
        return pa.table({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})

    return run


def _compare(pairs: DataFrame, full: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.distinct().join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
            .filter(100 * common >= least_percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def _pair(x: str, y: str) -> list:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    least_percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are alike.

    Words are runs between ASCII white space, A-Z lower-cased. Two documents are
    linked if their sets' Jaccard similarity is at least ``least_percent``
    percent, checked on the full sets. Returns (id_col, n_shingles,
    component_id, kept), one row for each row of ``docs``; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the row that has it.

    Null or wordless texts have 0 shingles and are linked with nothing. Repeated
    rows are in one group; if they also share the id, each is ``kept``. Ids are
    integers; a row with a null id never represents a group that has another id.
    Other columns are ignored.

    Scale: copies collapse first, so a text repeated any number of times is one
    set. The sets of a band first meet its most typical one, which settles most of
    a group of near copies, whatever its size. Only bands that then still hold
    different groups are compared throughout: small ones as pairs, large ones
    in blocks of up to 1,024 sets, which give out links and no pairs. The chance to miss a link at exactly 75 % is below 1 in 10,000.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = "id long, set_a long, set_b long, n long, hashes array<long>"
    marks = settle(map_batches(rows, _shingled(width, signed=True), kinds))
    sets = settle(marks.filter("n > 0").groupBy("set_a", "set_b")
                  .agg(F.min("id").alias("least_id"), F.first("n").alias("n"), F.first("hashes").alias("bands"))
                  .withColumn("node", F.monotonically_increasing_id()))

    bands = sets.select("node", "n", F.explode("bands").alias("band"))
    busy = bands.groupBy("band").agg(F.count("*").alias("shared")).filter("shared > 1")
    members = settle(bands.join(busy, "band"))
    weight = members.groupBy("node").agg(F.sum("shared").alias("weight"))
    tops = (members.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", "node", "n")).alias("t"))
            .select("band", F.col("t.node").alias("top"), F.col("t.n").alias("top_n")))
    members = settle(members.join(tops, "band"))

    # Only sets that share a band are fetched whole, once. They stay dealt by node, so that rounds move just the pairs.
    wanted = members.select("node").distinct().join(sets, "node").select("node", "set_a", "set_b", "least_id")
    among = docs.sparkSession.sparkContext.broadcast(id_filter(wanted.select("least_id")))
    found = map_batches(rows, _shingled(width, signed=False, among=among), kinds).dropDuplicates(["set_a", "set_b"])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full = (found.join(wanted.drop("least_id"), ["set_a", "set_b"]).select("node", F.col("hashes").alias("set"))
            .repartition(parts, "node").persist(StorageLevel.DISK_ONLY))

    # First every set meets the most typical one of each of its bands.
    near = (F.col("top") != F.col("node")) & (100 * F.least("n", "top_n") >= least_percent * F.greatest("n", "top_n"))
    links = settle(_compare(members.filter(near).select(*_pair("node", "top")), full, least_percent))

    # Then the sets of bands that still hold several groups meet one another: as pairs if few, else in blocks.
    placed = members.join(connect(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low <> high")
    open_ = settle(placed.join(mixed.select("band"), "band").select("band", "node", "root", "n", "shared", "top"))
    few = open_.filter(F.col("shared") <= FEW)
    other = few.select("band", F.col("node").alias("other"), F.col("root").alias("other_root"), F.col("n").alias("other_n"))
    pairs = few.join(other, "band").filter(
        (F.col("root") < F.col("other_root")) & (F.col("top") != F.col("node")) & (F.col("top") != F.col("other"))
        & (100 * F.least("n", "other_n") >= least_percent * F.greatest("n", "other_n"))).select(*_pair("node", "other"))
    blocks = F.ceil(F.col("shared") / BLOCK).cast("int")
    many = (open_.filter(F.col("shared") > FEW).withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1))).join(full, "node")
            .groupBy("band", F.least("block", "with"), F.greatest("block", "with")))
    within = many.applyInArrow(_links_within(least_percent), "a long, b long")
    groups = connect(links.union(_compare(pairs, full, least_percent)).union(within))
    full.unpersist()

    named = sets.select("set_a", "set_b", "node", "least_id")
    named = named.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("least_id").alias("least_id"))
    named = named.drop("least_id").join(smallest, "root")
    out = marks.select("id", "set_a", "set_b", "n").join(named.select("set_a", "set_b", "least_id"), ["set_a", "set_b"], "left")
    component = F.coalesce("least_id", "id")
    return out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.col("id").eqNullSafe(component).alias("kept"))
