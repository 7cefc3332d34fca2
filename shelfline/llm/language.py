"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, put, schema_with, settle
from shelfline.llm.words import Alphabet, Texts, Words, hash_words, mix, text_groups

LONGEST = 4
_U64 = np.uint64


@cache
def letters() -> Alphabet:
    """Words are runs of Unicode letters; upper and lower case have the same value."""
    kind, lower = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=_U64)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            kind[code] = 1
            if len(low := c.lower()) == 1:
                lower[code] = ord(low)
    value = mix(lower + _U64(1))
    value[kind == 0] = 0
    return Alphabet(kind, value)


def as_characters(texts: Texts) -> Texts:
    """The same texts as code points."""
    codes = np.frombuffer(texts.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    return Texts(texts.lo, texts.hi, codes, begins[texts.bounds])


def word_grams(texts: Texts, words: Words, chosen: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(index into ``chosen``, hash) of every ``n``-character piece of the chosen words."""
    table = letters()
    begin = words.starts[chosen]
    stop = np.flatnonzero(np.append(table.kind[texts.data], 0) == 0)
    end = np.minimum(stop[np.searchsorted(stop, begin)], texts.bounds[np.searchsorted(texts.bounds, begin, side="right")])
    count = np.maximum(end - begin - n + 1, 0)
    owner = np.repeat(np.arange(len(chosen)), count)
    at = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    out = np.full(len(at), n, dtype=_U64)
    for k in range(n):
        out = mix(out + table.value[texts.data[at + k]])
    return owner, out


class Model(NamedTuple):
    """Log frequencies (rows) by language (columns) of the known words (``keys[0]``) and n-grams (``keys[n]``)."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]

    def find(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(found, row) of each hash."""
        if not len(self.keys[n]):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        row = np.minimum(np.searchsorted(self.keys[n], hashes), len(self.keys[n]) - 1)
        return self.keys[n][row] == hashes, row


def equal_shares(sizes: dict[str, int], total: int) -> dict[str, float]:
    """The part to take of each size, so that all give the same amount, or all they have, and about ``total`` together."""
    out = {}
    for k, name in enumerate(sorted(sizes, key=sizes.get)):
        share = total / (len(sizes) - k)
        out[name] = min(1.0, share / sizes[name])
        total -= min(share, sizes[name])
    return out


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          most_docs: int = 10_000) -> Model:
    """Count words and character n-grams by language over about ``most_docs`` documents.

    Every language gives the same number of documents, or all it has, so that a
    rare one is learned as well beside a frequent one as alone. Documents are
    drawn by a hash of id and text; their number bounds the model. Rows without
    language are left out.
    """
    known = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    parts = equal_shares(dict(map(tuple, known.groupBy("lang").count().collect())), most_docs)
    rates = docs.sparkSession.createDataFrame(list(parts.items()), "lang string, part double")
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)) < F.col("part") * (1 << 40)
    sample = known.join(F.broadcast(rates), "lang").filter(draw).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            code, names = langs.indices.to_numpy().astype(np.int64), langs.dictionary
            for t in text_groups(batch.column("text")):
                t = as_characters(t)
                words = hash_words(t, letters())
                word_lang = np.repeat(code[t.lo:t.hi], np.diff(words.first))
                for n in range(LONGEST + 1):
                    owner, hashes = word_grams(t, words, np.arange(len(words.hashes)), n) if n else (slice(None), words.hashes)
                    for k in np.unique(word_lang):
                        keys, total = np.unique(hashes[word_lang[owner] == k], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(names[k], len(keys)), pa.array(np.full(len(keys), n)),
                             pa.array(keys.view(np.int64)), pa.array(total)], names=["lang", "length", "hash", "n"])

    counts = map_batches(sample, count, "lang string, length long, hash long, n long").groupBy("length", "hash", "lang").agg(F.sum("n").alias("n"))
    entries = settle(counts.groupBy("length", "hash").agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")))
    keys, logs, languages, parts = [], [], set(), []
    for n in range(LONGEST + 1):
        rows = entries.filter(F.col("length") == n).select("hash", F.explode("by")).toArrow()
        parts.append(rows)
        languages |= set(rows.column("key").unique().to_pylist())
    names = sorted(languages)
    for rows in parts:
        hashes, row = np.unique(rows.column("hash").to_numpy().view(_U64), return_inverse=True)
        table = np.full((len(hashes), len(names)), 0.5)
        if names:
            place = pa.compute.index_in(rows.column("key"), pa.array(names, pa.string())).to_numpy()
            table[row, place] += rows.column("value").to_numpy()
        keys.append(hashes)
        logs.append(np.log(table / np.maximum(table.sum(axis=0), 1)).astype(np.float32))
    return Model(names, keys, logs)


def word_scores(texts: Texts, words: Words, model: Model) -> np.ndarray:
    """Log frequency of every word by language; a word without any known piece says nothing.

    An unseen word takes the mean over its known n-grams of the greatest length that has any.
    """
    known, row = model.find(0, words.hashes)
    out = np.zeros((len(words.hashes), len(model.languages)))
    out[known] = model.logs[0][row[known]]
    todo = np.flatnonzero(~known)
    _, once, again = np.unique(words.hashes[todo], return_index=True, return_inverse=True)
    chosen, scores = todo[once], np.zeros((len(once), len(model.languages)))
    open_ = np.arange(len(chosen))
    for n in range(LONGEST, 0, -1):
        if not open_.size:
            break
        owner, hashes = word_grams(texts, words, chosen[open_], n)
        found, row = model.find(n, hashes)
        owner = owner[found]
        count = np.bincount(owner, minlength=len(open_))
        for k in range(len(model.languages)):
            total = np.bincount(owner, weights=model.logs[n][row[found], k], minlength=len(open_))
            scores[open_, k] = total / np.maximum(count, 1)
        open_ = open_[count == 0]
    out[todo] = scores[again]
    return out


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Append lang_pred and score, the language's probability (0 to 1) among the learned ones.

    Whole texts count. A text that is null or has no letters gets ``und`` and 0,
    as does every text if no language was learned. Ties go to the language that
    sorts first. Columns with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        names = np.array([*model.languages, "und"], dtype=object)
        for batch in batches:
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for t in text_groups(batch.column(text_col)):
                t = as_characters(t)
                words = hash_words(t, letters())
                some = np.flatnonzero(np.diff(words.first))
                if some.size and model.languages:
                    sums = np.add.reduceat(word_scores(t, words, model), words.first[some], axis=0)
                    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best[t.lo + some] = sums.argmax(axis=1)
                    score[t.lo + some] = odds.max(axis=1) / odds.sum(axis=1)
            yield put(batch, lang_pred=pa.array(names[best], pa.string()), score=pa.array(score))

    return map_batches(docs, run, schema_with(docs, lang_pred="string", score="double"))
