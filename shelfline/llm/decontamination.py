"""Find benchmark passages in documents: a prefix-filtered containment join with exact checks.

A benchmark item leaks where a window of its words stands in a document. A
window can only stand where its rarest word stands, so only that word, its
necessary prefix in the order of rarity, is looked up. Its place in the window
fixes where the window would begin (positional bound), which must leave room
for the whole window (length bound); then all its words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, put, settle
from shelfline.llm.words import ALNUM_LOWER, hash_words, text_groups

#: Text of benchmark items whose windows are held in memory at a time: about 100 MB of windows, 250 MB if all words have one letter.
BLOCK_BYTES = 4 << 20


class Windows(NamedTuple):
    """Windows of benchmark words, sorted by ``rare``: the hash of each one's rarest word."""

    rare: np.ndarray
    place: np.ndarray
    length: np.ndarray
    words: np.ndarray
    item: np.ndarray


def item_windows(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words padded with 0, length, index of the item) of every window; a shorter item is one window."""
    rows, length, item = [], [], []
    base = 0
    for t in text_groups(pa.array(texts, pa.string())):
        words = hash_words(t, ALNUM_LOWER)
        for i in range(t.hi - t.lo):
            own = words.of(i)
            if len(own):
                n = min(width, len(own))
                views = np.lib.stride_tricks.sliding_window_view(own, n)
                rows.append(np.pad(views, ((0, 0), (0, width - n))))
                length += [n] * len(views)
                item += [base + i] * len(views)
        base = t.hi
    words = np.concatenate(rows) if rows else np.zeros((0, width), np.uint64)
    return words, np.array(length, np.int64), np.array(item, np.int64)


def word_counts(docs: DataFrame, text_col: str, wanted: np.ndarray) -> dict[int, int]:
    """How often each of the ``wanted`` (sorted) word hashes occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for t in text_groups(batch.column(0)):
                words = hash_words(t, ALNUM_LOWER).hashes
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                total += np.bincount(at[known[at] == words], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["k", "n"])

    found = map_batches(docs.select(text_col), count, "k long, n long").groupBy("k").agg(F.sum("n"))
    return dict(map(tuple, found.collect()))


def prefix_windows(texts: list[str], width: int, docs: DataFrame, text_col: str) -> Windows:
    """Windows keyed by the word that is rarest over all documents."""
    words, length, item = item_windows(texts, width)
    inside = np.arange(width) < length[:, None]
    known = np.unique(words[inside])
    if not len(known):
        return Windows(known, length, length, words, item)
    count = np.zeros(len(known), np.int64)
    for k, n in word_counts(docs, text_col, known).items():
        count[k] = n
    rank = np.where(inside, count[np.minimum(np.searchsorted(known, words), len(known) - 1)], np.iinfo(np.int64).max)
    place = rank.argmin(axis=1)
    rare = words[np.arange(len(words)), place]
    order = np.argsort(rare, kind="stable")
    return Windows(*(x[order] for x in (rare, place, length, words, item)))


def find_windows(hashes: np.ndarray, first: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(first word, window) of every occurrence of a window inside one text."""
    if not len(windows.rare):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = np.searchsorted(windows.rare, hashes, side="left")
    hit = np.flatnonzero((low < len(windows.rare)) & (windows.rare[np.minimum(low, len(windows.rare) - 1)] == hashes))
    low = low[hit]
    n = np.searchsorted(windows.rare, hashes[hit], side="right") - low
    window = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(hit, n)
    text = np.searchsorted(first, at, side="right") - 1
    begin = at - windows.place[window]
    fits = (begin >= first[text]) & (begin + windows.length[window] <= first[text + 1])
    begin, window = begin[fits], window[fits]
    for k in range(windows.words.shape[1]):
        same = (windows.length[window] <= k) | (hashes[np.minimum(begin + k, len(hashes) - 1)] == windows.words[window, k])
        begin, window = begin[same], window[same]
    return begin, window


def _merge(begin: np.ndarray, end: np.ndarray) -> list[dict[str, int]]:
    """Stretches covered by overlapping or touching spans."""
    out: list[dict[str, int]] = []
    for a, b in sorted(zip(begin.tolist(), end.tolist(), strict=True)):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], b)
        else:
            out.append({"begin": a, "end": b})
    return out


_SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", width: int = 10) -> DataFrame:
    """Append to every document the benchmark passages that it holds.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. A window is ``width`` consecutive words of an item; a
    shorter item is one window. Appends n_words (long), leaks (the stretches of
    words covered by windows, as an array of begin and end, exclusive) and
    leaked_items (ids as strings, distinct, in order), replacing columns with
    these names.

    Null or wordless documents get 0 words and empty arrays; so do all when the
    benchmark is empty. Items without id or words are passed over; items that
    share an id count as one.

    The benchmark is taken in blocks of about 4 MB of text, however many items that
    is: each is sent to the tasks and met by every document, so its size is never a
    limit. Documents aren't shuffled.
    """
    out = docs.drop("n_words", "leaks", "leaked_items").withColumns({
        "n_words": F.lit(0).cast("long"), "leaks": F.array().cast("array<struct<begin:long,end:long>>"),
        "leaked_items": F.array().cast("array<string>")})
    items = benchmark.filter(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull()).select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        if block:
            out = settle(out)
        out = _mark(out, text_col, [r.item for r in rows], prefix_windows([r.text for r in rows], width, docs, text_col))
    return out


def _mark(docs: DataFrame, text_col: str, names: list[str], windows: Windows) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((names, windows))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, windows = shared.value
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            leaks, items = batch.column("leaks").to_pylist(), batch.column("leaked_items").to_pylist()
            for t in text_groups(batch.column(text_col)):
                words = hash_words(t, ALNUM_LOWER)
                counts[t.lo:t.hi] = np.diff(words.first)
                begin, window = find_windows(words.hashes, words.first, windows)
                text = np.searchsorted(words.first, begin, side="right") - 1
                for i in np.unique(text):
                    own = text == i
                    a = begin[own] - words.first[i]
                    old = leaks[t.lo + i]
                    leaks[t.lo + i] = _merge(np.append(a, [x["begin"] for x in old]).astype(int),
                                             np.append(a + windows.length[window[own]], [x["end"] for x in old]).astype(int))
                    items[t.lo + i] = sorted({*items[t.lo + i], *(names[k] for k in np.unique(windows.item[window[own]]))})
            yield put(batch, n_words=pa.array(counts), leaks=pa.array(leaks, _SPANS), leaked_items=pa.array(items, pa.list_(pa.string())))

    return map_batches(docs, mark, docs.schema)
