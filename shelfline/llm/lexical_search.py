"""Ranked lexical search over blocked posting lists.

Every task indexes its documents in segments. A term's posting list is
clustered by the similarity of its documents, and each block stores the highest
impact of every term in any of its documents. No document of a block can score
above the query's product with that summary, so a block is read unless this
bound stays below the worst score still wanted. Results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shelfline.llm.best import Best, query_blocks, rank
from shelfline.llm.frames import map_batches
from shelfline.llm.words import ALNUM_LOWER, hash_words, text_groups

#: Text of the queries that meet the documents at a time, in bytes.
BLOCK_BYTES = 100_000
#: Size of a segment's table of documents by terms, in bytes.
SEGMENT_BYTES = 32 << 20
#: Documents of a posting list in one block, on average.
BLOCK_DOCS = 32
#: Dimensions in which documents are compared for clustering.
SKETCH = 16


class Postings(NamedTuple):
    """Query terms in some texts: (text, term, occurrences), and the number of all terms of each text."""

    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    length: np.ndarray


def postings(column: pa.Array, known: np.ndarray) -> Iterator[tuple[int, int, Postings]]:
    """Look up the ``known`` (sorted) term hashes in groups of texts; yields (first text, end, postings)."""
    for t in text_groups(column):
        words = hash_words(t, ALNUM_LOWER)
        length = np.diff(words.first)
        at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        hit = known[at] == words.hashes
        text = np.repeat(np.arange(t.hi - t.lo), length)[hit]
        key, count = np.unique(text * len(known) + at[hit], return_counts=True)
        yield t.lo, t.hi, Postings(key // len(known), key % len(known), count, length)


class Statistics(NamedTuple):
    docs: int
    length: int
    frequency: np.ndarray


def corpus_statistics(docs: DataFrame, text_col: str, known: np.ndarray) -> Statistics:
    """Number of documents with a term, their terms with repeats, and how many hold each ``known`` term."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for _, _, p in postings(batch.column(0), known):
                total[:-2] += np.bincount(p.term, minlength=len(known))
                total[-2:] += np.count_nonzero(p.length), p.length.sum()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["k", "n"])

    total = np.zeros(len(known) + 2, np.int64)
    for k, n in map_batches(docs.select(text_col), count, "k long, n long").groupBy("k").agg(F.sum("n")).collect():
        total[k] = n
    return Statistics(int(total[-2]), int(total[-1]), total[:-2])


class Queries(NamedTuple):
    """Term hashes of a block of queries, sorted, and the terms and weights of each query."""

    ids: pa.Array
    known: np.ndarray
    terms: list[np.ndarray]
    weights: list[np.ndarray]


def weigh(rows: list[Row], docs: DataFrame, text_col: str) -> tuple[Queries, Statistics] | None:
    """Terms and weights of the queries in ``rows`` (id, text); None if they have no terms."""
    texts = pa.array([r[1] for r in rows], pa.string())
    own = [words.of(i) for t in text_groups(texts) for words in [hash_words(t, ALNUM_LOWER)] for i in range(t.hi - t.lo)]
    known = np.unique(np.concatenate(own))
    if not len(known):
        return None
    stats = corpus_statistics(docs, text_col, known)
    weight = np.array([math.floor(1000 * math.log((2 * stats.docs + 2) / (2 * n + 1))) for n in stats.frequency.tolist()], float)
    terms, weights = [], []
    for words in own:
        term, repeats = np.unique(np.searchsorted(known, words), return_counts=True)
        terms.append(term)
        weights.append(weight[term] * repeats)
    return Queries(pa.array([r[0] for r in rows]), known, terms, weights), stats


def impacts(p: Postings, stats: Statistics) -> np.ndarray:
    """What an occurrence of a term adds to a document's score, for a weight of one."""
    norm = 25 + 75 * p.length[p.text] * stats.docs // max(stats.length, 1)
    return 1_000_000_000 * p.count // (1000 * p.count + 8 * norm)


class Segment:
    """Some documents by terms: impacts, and posting lists in blocks of similar documents."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int):
        self.ids = ids
        self.impact = np.zeros((len(ids), terms), np.float32)  # below 2**24, so exact
        self.impact[doc, term] = impact
        order = np.lexsort((doc, term))
        self.docs = doc[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        self.top = self.impact.max(axis=0, initial=0)
        self.sketch = self.impact @ np.random.default_rng(1).choice(np.float32([-1, 1]), (terms, SKETCH))
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def list_of(self, term: int) -> np.ndarray:
        return self.docs[self.first[term]:self.first[term + 1]]

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(documents, first of each block and the end, highest impacts by block) of a term, built when first needed."""
        if term not in self.blocks:
            docs = self.list_of(term)
            centres = self.sketch[docs[::BLOCK_DOCS]]
            nearest = (self.sketch[docs] @ centres.T).argmax(axis=1)
            docs = docs[np.argsort(nearest, kind="stable")]
            first = np.flatnonzero(np.diff(np.sort(nearest), prepend=-1))
            self.blocks[term] = docs, np.append(first, len(docs)), np.maximum.reduceat(self.impact[docs], first, axis=0)
        return self.blocks[term]

    def search(self, query: int, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that can be among the best of one query.

        Terms are taken by what they can add at most. Once the terms that are
        left can't reach the worst score wanted, documents that hold only those
        are out.
        """
        most = self.top[terms] * weights
        order = np.argsort(-most)[:np.count_nonzero(most)]
        left = np.cumsum(most[order][::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for k, bound in zip(order, left, strict=True):
            if bound < best.least[query]:
                break
            docs = self.list_of(terms[k])
            if len(docs) > BLOCK_DOCS:
                docs, first, summary = self.blocks_of(terms[k])
                keep = summary[:, terms].astype(float) @ weights >= best.least[query]
                docs = docs[np.repeat(keep, np.diff(first))]
            docs = docs[~seen[docs]]
            seen[docs] = True
            if len(docs):
                scores = self.impact[np.ix_(docs, terms)].astype(float) @ weights
                own = scores > 0
                best.offer(query, self.ids[docs[own]], scores[own].astype(np.int64))


def segments(batches: Iterator[pa.RecordBatch], known: np.ndarray, stats: Statistics) -> Iterator[Segment]:
    """Index the rows (id, text) of a task in segments of bounded size."""
    most = max(1, SEGMENT_BYTES // (4 * len(known)))
    parts, rows = [], 0

    def build() -> Segment:
        ids, doc, term, impact = (np.concatenate(x) for x in zip(*parts, strict=True))
        return Segment(ids, doc, term, impact, len(known))

    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for lo, hi, p in postings(batch.column(1), known):
            impact = impacts(p, stats)
            for a in range(0, hi - lo, most):
                b = min(a + most, hi - lo)
                if rows + b - a > most:
                    yield build()
                    parts, rows = [], 0
                own = slice(*np.searchsorted(p.text, [a, b]))
                parts.append((ids[lo + a:lo + b], p.text[own] - a + rows, p.term[own], impact[own]))
                rows += b - a
    if parts:
        yield build()


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query text best: (``query_col``, rank, ``id_col``, score).

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. Scores follow BM25 (k1 = 0.8 and b = 0.75) in whole
    numbers: rare terms weigh more, repeats add ever less, and long documents
    count for less. Equal scores are ranked by id; only scores above 0 count.

    Documents without text take no part; those without an id count in the
    statistics but are never found. Rows that share an id count as one, with
    the best score of any. The same holds for queries. Queries without a match
    have no rows. Other columns are ignored, whatever their names.

    Queries are taken in blocks of 100 kB of text. For each block the documents
    are read twice, once for the statistics; they aren't shuffled, and each
    task passes on at most ``k`` rows a query.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = queries.select(F.col(query_col).alias("item"), F.col(query_text_col).alias("text")).dropna().distinct()
    kind = items.schema["item"].dataType.simpleString()
    found = [_search_block(docs, block, kind, k) for block in query_blocks(items, F.octet_length("text") + 1, BLOCK_BYTES)]
    none = docs.sparkSession.createDataFrame([], f"item {kind}, id long, score long")
    return rank(reduce(DataFrame.union, found, none), "item", "id", "score", k).toDF(query_col, "rank", id_col, "score")


def _search_block(docs: DataFrame, rows: list[Row], kind: str, k: int) -> DataFrame:
    schema = f"item {kind}, id long, score long"
    weighed = weigh(rows, docs, "text")
    if weighed is None:
        return docs.sparkSession.createDataFrame([], schema)
    shared = docs.sparkSession.sparkContext.broadcast(weighed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, stats = shared.value
        best = Best(len(queries.ids), k)
        for segment in segments(batches, queries.known, stats):
            for q, (terms, weights) in enumerate(zip(queries.terms, queries.weights, strict=True)):
                segment.search(q, terms, weights, best)
        query, ids, scores = best.found()
        yield pa.RecordBatch.from_arrays([queries.ids.take(pa.array(query)), pa.array(ids), pa.array(scores)], names=["item", "id", "score"])

    return map_batches(docs.dropna(), run, schema)
