"""Group spelling variants: words one edit apart, each led to its most frequent neighbour.

A word is described by how often it has each letter. One inserted, deleted or
replaced letter changes this by a squared distance of one or two, so products
of letter-count tables (Gram matrices) find all pairs that can be one edit
apart; those are then compared letter by letter.

Words meet in blocks. A block holds words that agree in how many letters they
have from each of five classes, which fixes their length. An edit moves a word
to one of 30 neighbouring combinations or keeps it in its own, so only
neighbouring blocks are multiplied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, settle

#: Letters of Latin words.
LETTERS = "A-Za-zÀ-ÿ"
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 100_000
#: Words in a block, on average at most.
BLOCK_WORDS = 1024
CLASSES = 5
#: Letters are counted in so many columns; letters that share one only make more pairs to compare.
COLUMNS = 32

_STEP = 1 << 12 * np.arange(CLASSES, dtype=np.int64)
#: What one edit adds to a block's cell and length: nothing, a letter more, or another class for a letter. The rest are their opposites.
_EDITS = [(0, 0), *((step, 1) for step in _STEP.tolist()), *((int(_STEP[a] - _STEP[b]), 0) for a in range(CLASSES) for b in range(a))]
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, text_col: str, least_letters: int) -> DataFrame:
    """(word, n): all runs of at least ``least_letters`` letters, with A-Z lower-cased, and how often they occur."""
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([w.translate(_LOWER) for w in seen], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(run.findall(text.as_py() or ""))
                if len(seen) > COUNTED_WORDS:
                    yield flush()
                    seen.clear()
        yield flush()

    return map_batches(docs.select(text_col), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words, one after the other."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)


def _with_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append each word's cell: its letters of each class, as digits of one number."""
    for batch in batches:
        words = batch.column("word").to_pylist()
        length = np.fromiter(map(len, words), np.int64, len(words))
        digits = _STEP[_letters(words) % CLASSES]
        ends = np.concatenate([[0], np.cumsum(digits)])[np.concatenate([[0], np.cumsum(length)])]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.diff(ends))], names=["word", "n", "cell"])


def word_blocks(words: DataFrame) -> DataFrame:
    """(cell, length, part, words, counts): blocks of words in order; cells with many words have several parts."""
    placed = settle(map_batches(words, _with_cell, "word string, n long, cell long").withColumn("length", F.length("word")))
    parts = placed.groupBy("cell", "length").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts"))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).alias("part")
    rows = placed.join(parts, ["cell", "length"]).select("cell", "length", part, F.struct("word", "n").alias("w"))
    block = rows.groupBy("cell", "length", "part").agg(F.array_sort(F.collect_list("w")).alias("w"))
    return block.select("cell", "length", "part", F.array_join("w.word", " ").alias("words"), F.col("w.n").alias("counts"))


class Block(NamedTuple):
    words: list[str]
    letters: np.ndarray
    columns: np.ndarray


@lru_cache(maxsize=4)
def _read_block(text: str) -> Block:
    words = text.split(" ")
    letters = _letters(words).reshape(len(words), -1)
    place = np.arange(len(words))[:, None] * COLUMNS + letters % COLUMNS
    exact = np.float32 if letters.shape[1] < 1 << 11 else np.float64
    return Block(words, letters, np.bincount(place.ravel(), minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).astype(exact))


def close_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two letter-count tables with a squared distance of at most two."""
    half_a, half_b = (np.einsum("ij,ij->i", x, x)[:, None] / 2 for x in (a, b))
    # |a - b|**2 / -2 in one product
    gram = np.hstack([a, -half_a, np.ones_like(half_a)]) @ np.hstack([b, np.ones_like(half_b), -half_b]).T
    return np.nonzero(gram >= -1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of code points are one replaced letter apart, or one inserted if ``a`` has a letter less or more."""
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    n = a.shape[1]
    differ = a != b[:, :n]
    if b.shape[1] == n:
        return differ.sum(axis=1) == 1
    # From the first difference on, the longer word must go on one letter later.
    return ~((a != b[:, 1:]) & np.logical_or.accumulate(differ, axis=1)).any(axis=1)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n_near, near, near_n) for each word of a pair of blocks that has words one edit away in the other."""
    for batch in batches:
        out: dict[str, list] = {"word": [], "n_near": [], "near": [], "near_n": []}
        counts = [batch.column(x) for x in ("counts", "other_counts")]
        for row, (one, two, same) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("words", "other_words", "same")), strict=True)):
            a, b = _read_block(one), _read_block(two)
            i, j = close_pairs(a.columns, b.columns)
            if same:
                i, j = i[i < j], j[i < j]
            fits = one_edit(a.letters[i], b.letters[j])
            i, j = i[fits], j[fits]
            n_a, n_b = (c[row].values.to_numpy() for c in counts)
            for own, i, other, j, n in ((a, i, b, j, n_b), (b, j, a, i, n_a)):
                order = np.lexsort((j, -n[j], i))  # words of a block are in order, so ties go to the smallest
                word, first, links = np.unique(i[order], return_index=True, return_counts=True)
                near = j[order][first]
                out["word"] += [own.words[x] for x in word.tolist()]
                out["near"] += [other.words[x] for x in near.tolist()]
                out["n_near"] += links.tolist()
                out["near_n"] += n[near].tolist()
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())]))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): number of words one edit away, and the most frequent of them.

    ``words`` has (word, n), each word once. Ties go to the smallest word in
    code-point order. Words without neighbours are left out.
    """
    blocks = settle(word_blocks(words))
    edits = F.array(*(F.struct(F.lit(cell).cast("long").alias("cell"), F.lit(letters).alias("letters")) for cell, letters in _EDITS))
    moved = blocks.select("*", F.explode(edits).alias("edit")).select(
        (F.col("cell") + F.col("edit.cell")).alias("cell"), (F.col("length") + F.col("edit.letters")).alias("length"),
        F.col("part").alias("from"), (F.col("edit.cell") == 0).alias("own"), "words", "counts")
    others = blocks.select("cell", "length", "part", F.col("words").alias("other_words"), F.col("counts").alias("other_counts"))
    pairs = moved.join(others, ["cell", "length"]).filter("not own or from <= part").withColumn("same", F.expr("own and from = part"))
    found = map_batches(pairs.select("words", "counts", "other_words", "other_counts", "same"), _neighbours,
                        "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rarity"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.word").alias("form"), (-F.col("best.rarity")).alias("form_n"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root): where each chain of (word, form) ends. Chains must not be circular."""
    chains = settle(forms.toDF("word", "root"))
    while True:
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = settle(chains.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        chains = longer.drop("moved")
        if longer.filter("moved").isEmpty():
            return chains


def find_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """Lead every word of the texts to the spelling it is probably a variant of: (word, form, root, n, n_near, form_n).

    Words are runs of Latin letters with A-Z lower-cased, of at least
    ``least_letters`` letters, found at least ``least_count`` times (n). Two
    words are near if one inserted, deleted or replaced letter turns one into
    the other. A word's form is its most frequent near word (of equals, the
    smallest in code-point order) if that is at least ``times`` (2 or more) as
    frequent, else null, with form_n its count. The root is found by following
    forms to the last; without a form it is the word itself. n_near counts the
    near words.

    Null texts have no words; repeated rows count again. Other columns are
    ignored, whatever their names. Without words the result is empty.
    """
    words = settle(count_words(docs, text_col, least_letters).filter(F.col("n") >= least_count))
    near = settle(near_words(words))
    formed = near.join(words, "word").filter(F.col("form_n") >= times * F.col("n")).select("word", "form", "form_n")
    roots = follow(formed.select("word", "form"))
    out = words.join(near.select("word", "n_near"), "word", "left").join(formed, "word", "left").join(roots, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
