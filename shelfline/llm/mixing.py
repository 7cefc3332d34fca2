"""Mix sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, put, schema_with, spare
from shelfline.llm.words import SPACED, hash_words, mix, text_groups

SHARDS = 64
#: Parts that a source's documents are laid out in.
PARTS = 1024


def water_fill(sizes: dict[str | None, int], weights: dict[str | None, float], most: int) -> dict[str | None, float]:
    """Share the sum of ``sizes`` by weight; a source stops at ``most`` times its size and the rest is reshared."""
    targets: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), set(sizes)
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def permute(index: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0 to ``n`` - 1 chosen by ``key``: a Feistel network, walked until it lands inside."""
    half = np.ceil(np.log2(np.maximum(n, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while todo.size:
        h, m = half[todo], mask[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + key[todo] + np.uint64(turn << 40)) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draw_counts(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each output shard (row) takes from each source (column).

    Every shard's counts are a multinomial draw by what each source still owes;
    a draw beyond that is cut and its slots drawn again, so columns add up to
    the quotas exactly.
    """
    random, owed = np.random.default_rng(seed), np.array(quotas, dtype=np.int64)
    counts = np.zeros((shards, len(quotas)), dtype=np.int64)
    for shard in range(shards):
        slots = int(owed.sum()) // (shards - shard)
        while slots:
            drawn = np.minimum(random.multinomial(slots, owed / owed.sum()), owed)
            counts[shard] += drawn
            owed -= drawn
            slots -= int(drawn.sum())
    return counts


def with_word_count(docs: DataFrame, text_col: str = "text", out: str = "size") -> DataFrame:
    """Append the number of words (runs between ASCII white space) of each text; null has none."""
    docs = docs.drop(out)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(hash_words(t, SPACED).first) for t in text_groups(batch.column(text_col))]
            yield put(batch, **{out: pa.array(np.concatenate(counts) if counts else [], pa.int64())})

    return map_batches(docs, count, schema_with(docs, **{out: "long"}))


def lay_out(docs: DataFrame, source_col: str, size_col: str, order: list[str], start: str) -> DataFrame:
    """Append ``start``: the words before the row in its source's stream of documents.

    A source is laid out in 1,024 parts by hash, so that one which holds most
    rows is still spread over many tasks; parts follow one another without gaps.
    """
    part, base = spare(docs.columns, "_part", "_base")
    parts = docs.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    sums = parts.groupBy(source_col, part).agg(F.sum(size_col).alias("words"))
    earlier = Window.partitionBy(source_col).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select(F.col(source_col).alias("_s"), F.col(part).alias("_p"),
                        F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias(base))
    within = Window.partitionBy(source_col, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (parts.withColumn(start, F.coalesce(F.sum(size_col).over(within), F.lit(0)))
            .join(bases, F.col(source_col).eqNullSafe(F.col("_s")) & (F.col(part) == F.col("_p")))
            .withColumn(start, F.col(start) + F.col(base)).drop("_s", "_p", part, base))


def _cut_text(texts: pa.Array, row: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The stretch of ``texts[row[k]]`` from word ``begin[k]`` to the next stretch of that text, for every k."""
    out, k = [], 0
    for t in text_groups(texts):
        words = hash_words(t, SPACED)
        while k < len(row) and row[k] < t.hi:
            i = row[k] - t.lo
            low = t.bounds[i] if begin[k] == 0 else words.starts[words.first[i] + begin[k]]
            more = k + 1 < len(row) and row[k + 1] == row[k]
            high = words.starts[words.first[i] + begin[k + 1]] if more else t.bounds[i + 1]
            out.append(t.data[low:high].tobytes().decode())
            k += 1
    return pa.array(out, pa.string())


def cut_blocks(docs: DataFrame, start: str, size_col: str, block: str, text_col: str | None, block_words: int) -> DataFrame:
    """One row for each block that a document reaches into: ``block``, ``from_word``, ``words`` and that part of the text."""
    schema = schema_with(docs, **{block: "long"}, from_word="long", words="long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            begin, size = b.column(start).to_numpy(), b.column(size_col).to_numpy()
            first = begin // block_words
            n = np.where(size > 0, (begin + size - 1) // block_words - first + 1, 1)
            row = np.repeat(np.arange(len(n)), n)
            at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            low = np.maximum(at * block_words, begin[row])
            words = np.minimum((at + 1) * block_words, (begin + size)[row]) - low
            at[words == 0] = -1  # no words: in no block
            narrow = b.select([c for c in b.schema.names if c != text_col]).take(pa.array(row))
            text = {text_col: _cut_text(b.column(text_col), row, low - begin[row])} if text_col else {}
            whole = put(narrow, **text, **{block: pa.array(at), "from_word": pa.array(low - begin[row]), "words": pa.array(words)})
            yield whole.select(schema.names)

    return map_batches(docs, cut, schema)


def plan_mix(sizes: dict[str | None, int], targets: dict[str | None, float], block_words: int, shards: int,
             seed: int, spark: SparkSession) -> DataFrame:
    """The blocks that fill every slot of the mix: (shard, slot, source, block).

    A source's slots run through its blocks in a new pseudorandom order each
    time round, so no block is taken twice more often than another.
    """
    names = [s for s in sizes if sizes[s]]
    blocks = {s: -(-sizes[s] // block_words) for s in names}
    quotas = []
    for s in names:
        rounds, rest = divmod(round(targets[s]), sizes[s])
        quotas.append(rounds * blocks[s] + min(round(rest / block_words), blocks[s]))
    counts = draw_counts(quotas, shards, seed)
    starts, slots = np.cumsum(counts, axis=0) - counts, np.cumsum(counts, axis=1) - counts
    draws = [(h, k, names[k], blocks[names[k]], int(starts[h, k]), int(slots[h, k]), int(counts[h, k]))
             for h in range(shards) for k in range(len(names)) if counts[h, k]]
    step = 1 << 16  # a long run of slots is unrolled in two stages, so that no row holds a long array
    runs = spark.createDataFrame(draws, "shard int, k int, source string, blocks long, start long, slot long, n long").withColumn(
        "from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(step).cast("long")))).repartition(
        F.col("shard"), F.col("k"), F.col("from"))
    each = runs.withColumn("i", F.explode(F.sequence("from", F.least(F.col("n"), F.col("from") + step) - 1)))
    each = each.select("shard", (F.col("slot") + F.col("i")).alias("slot"), "source", "k", "blocks",
                       (F.col("start") + F.col("i")).alias("turn"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            k, n, turn = (b.column(c).to_numpy().astype(np.int64) for c in ("k", "blocks", "turn"))
            key = mix((k * 1_000_003 + turn // np.maximum(n, 1) + seed).astype(np.uint64))
            yield pa.RecordBatch.from_arrays([b.column("shard"), b.column("slot"), b.column("source"),
                                              pa.array(permute(turn % n, n, key))], names=["shard", "slot", "source", "block"])

    return map_batches(each, pick, "shard int, slot long, source string, block long")


def mix_sources(docs: DataFrame, weights: list[float], source_col: str = "source", size_col: str = "size",
                text_col: str | None = None, order: tuple[str, ...] = ("doc_id",), most: int = 3,
                block_words: int = 256, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Choose blocks of words from every source so that the mix meets the target weights.

    ``docs`` must hold ``size_col``, the document's words as ``with_word_count``
    counts them. Sources in code-point order, null last, weigh ``weights`` in
    turn and share as many words as there are; no source is taken more than
    ``most`` times over and what it can't give goes to the others by weight.

    Each source's documents form one stream, cut into blocks of ``block_words``
    words (the last may be shorter). Returns the columns of ``docs`` and (shard,
    slot, from_word, words, source_size, target), one row for each stretch of a
    document in a slot of the mix; ``text_col``, if given, holds just that
    stretch. Stretches that the mix leaves out, and documents without words,
    have a null shard and slot and 0 words. Columns with these names are
    replaced. Rows that tie in ``order`` and size may swap places. An empty table
    gives an empty mix.

    Only one total per source reaches the driver.
    """
    docs = docs.drop("shard", "slot", "from_word", "words", "source_size", "target")
    sums = docs.groupBy(source_col).agg(F.sum(size_col)).collect()
    sizes = {s: n for s, n in sorted(sums, key=lambda r: (r[0] is None, r[0] or ""))}
    targets = water_fill(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)}, most)
    spark = docs.sparkSession
    start, block, s, b = spare(docs.columns, "_start", "_block", "_s", "_b")
    facts = spark.createDataFrame([(name, n, targets[name]) for name, n in sizes.items()],
                                  f"{s} string, source_size long, target double")
    pieces = cut_blocks(lay_out(docs, source_col, size_col, [*order, size_col], start), start, size_col, block, text_col, block_words)
    slots = plan_mix(sizes, targets, block_words, shards, seed, spark).toDF("shard", "slot", s, b)
    taken = pieces.join(slots.hint("merge"), F.col(source_col).eqNullSafe(F.col(s)) & (F.col(block) == F.col(b)), "left").drop(s, b, block, start)
    return (taken.withColumn("words", F.when(F.col("shard").isNull(), 0).otherwise(F.col("words")))
            .join(F.broadcast(facts), F.col(source_col).eqNullSafe(F.col(s))).drop(s))
