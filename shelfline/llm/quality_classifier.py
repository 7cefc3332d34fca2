"""Text quality by hashed word n-grams and logistic regression, learned with FTRL-proximal updates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import bound_session, map_batches, put, schema_with
from shelfline.llm.words import Alphabet, Texts, alphabet, hash_words, ngrams, text_groups

SLOTS = 1 << 18
#: Slot 0 is the intercept; these two say whether a word is repeated.
REPEATED, NOT_REPEATED = 1, 2
#: Learners that each see a part of the sample; their weights are averaged.
LEARNERS = 8
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.0005, 0.001
SCALE = 16.0
EPOCHS = 3


def _letters_and_marks() -> Alphabet:
    """Letters and digits form words, and so do runs of other marks."""
    base = alphabet(set(range(33)) | {127}, fold_case=False)
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    base.kind[marks] = 2
    return base


TOKENS = _letters_and_marks()


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Slots of every text's words and word pairs, and where each text's begin.

    A word that stands one or two places before as well is marked as repeated,
    whatever the word, so that repetition is learned from few examples.
    """
    words = hash_words(texts, TOKENS)
    pairs = ngrams(words.hashes, 2)
    slots = np.full((len(words.hashes), 3), NOT_REPEATED)
    slots[:, 0] = words.hashes % np.uint64(SLOTS - 3) + np.uint64(3)
    slots[:len(pairs), 1] = pairs % np.uint64(SLOTS - 3) + np.uint64(3)
    last = words.first[1:][np.diff(words.first) > 0] - 1
    slots[last, 1] = slots[last, 0]  # no pair runs on into the next text
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    for back in (1, 2):
        same = (words.hashes[back:] == words.hashes[:-back]) & (text[back:] == text[:-back])
        slots[back + np.flatnonzero(same), 2] = REPEATED
    return slots.reshape(-1), 3 * words.first


def as_example(slots: np.ndarray, label: int) -> tuple[np.ndarray, np.ndarray, int]:
    """A text as a sparse vector: its distinct slots, their weight in the text, and the label."""
    at, count = np.unique(slots, return_counts=True)
    return (np.append(0, at).astype(np.int32), np.append(1.0, SCALE * count / max(1, len(slots))).astype(np.float32), label)


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """FTRL-proximal logistic regression; slot 0 is the intercept."""
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(EPOCHS):
        for at, x, label in examples:
            w = weights(z[at], n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(z, n)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_rows: int = 24_000) -> np.ndarray:
    """Learn weights from about ``most_rows`` labelled documents, chosen by a hash of the id.

    Rows without id or label are left out; of several labels for one id the
    highest counts. With no labelled document all weights are 0 and every score is 0.5.
    """
    known = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("label"))
    share = min(1.0, most_rows / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1_000_000))
    sample = known.filter(draw < share * 1_000_000)  # bounded by most_rows, so it may go to every task
    rows = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(sample), id_col).select(
        F.pmod(F.xxhash64(id_col), F.lit(LEARNERS)).alias("learner"), F.xxhash64("text", id_col).alias("order"), "text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            order, labels = batch.column("order").to_pylist(), batch.column("label").to_pylist()
            for t in text_groups(batch.column("text")):
                slots, first = features(t)
                found += [(order[t.lo + i], as_example(slots[first[i]:first[i + 1]], labels[t.lo + i])) for i in range(t.hi - t.lo)]
        found.sort(key=lambda x: x[0])
        weights = learn([example for _, example in found]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"n": [len(found)], "weights": [weights.tobytes()]})

    models = bound_session(rows).groupBy("learner").applyInArrow(fit, "n long, weights binary").collect()
    total = sum(m.n for m in models)
    return sum((np.frombuffer(m.weights, np.float32) * (m.n / total) for m in models), np.zeros(SLOTS, np.float32)).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", out: str = "score") -> DataFrame:
    """Append the probability (0 to 1) that a text is good.

    Any text has a score; null and empty texts get the intercept's. An existing
    column of that name is replaced. Texts are scored where they are, without a shuffle.
    """
    docs = docs.drop(out)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value.astype(np.float64)
        for batch in batches:
            logits = [np.zeros(0)]
            for t in text_groups(batch.column(text_col)):
                slots, first = features(t)
                sums = np.diff(np.concatenate([[0.0], np.cumsum(w[slots])])[first])
                logits.append(w[0] + SCALE * sums / np.maximum(1, np.diff(first)))
            yield put(batch, **{out: pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits), -35, 35))))})

    return map_batches(docs, run, schema_with(docs, **{out: "double"}))
