"""Quality rules whose cutoffs limit, with confidence, how many good documents they reject.

Each rule compares a share (symbols, repeated lines, repeated words) with a
cutoff. Cutoffs are chosen for each stratum on labelled documents: a cutoff is
certified when an exact binomial test shows that it rejects at most the allowed
share of good documents, and the error level is divided among all rules and
strata. Cutoffs are tested from the mildest on until one fails (a fixed
sequence), so their number needs no further correction.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.frames import map_batches, put, schema_with
from shelfline.llm.words import SPACED, alphabet, hash_words, ngrams, sums_between, text_groups

LINES = alphabet({0x0A}, fold_case=False)
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Cutoffs 1/100 to 100/100 are tried.
STEPS = 100
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
#: Each rule rejects documents whose share (first by second) is above its cutoff.
RULES = {"symbols": ("n_symbols", "word_chars"), "lines": ("n_dup_lines", "n_lines"), "words": ("n_repeat_words", "n_words")}


def _repeated(runs: np.ndarray, width: int, n_words: int) -> int:
    """Words inside runs that occur at least twice."""
    _, inverse, count = np.unique(runs, return_inverse=True, return_counts=True)
    if len(count) == len(runs):
        return 0
    again = np.flatnonzero(count[inverse] > 1)
    covered = np.zeros(n_words, dtype=bool)
    for k in range(width):
        covered[again + k] = True
    return int(covered.sum())


def measure(docs: DataFrame, text_col: str = "text", width: int = 3) -> DataFrame:
    """Replace the text by counts over all of it.

    n_words: runs between ASCII white space; word_chars: code points in them;
    n_symbols: characters of ``#*$%&|<>``; n_lines: lines with a word;
    n_dup_lines: those equal to an earlier line; n_repeat_words: words in
    ``width``-word windows that occur at least twice in the text. All are 0 for
    null and empty texts. Columns with these names are replaced.
    """
    docs = docs.drop(*MEASURES)
    schema = schema_with(docs.drop(text_col), **dict.fromkeys(MEASURES, "long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((0, len(MEASURES)), np.int64)]
            for t in text_groups(batch.column(text_col)):
                words, lines = hash_words(t, SPACED), hash_words(t, LINES)
                n_words = np.diff(words.first)
                chars = sums_between((SPACED.kind[t.data] != 0) & ((t.data & 0xC0) != 0x80), t.bounds)
                symbols = sums_between(_IS_SYMBOL[t.data], t.bounds)
                filled = np.diff(np.append(np.searchsorted(words.starts, lines.starts), len(words.starts))) > 0
                runs = ngrams(words.hashes, width)
                n_lines, dup, again = (np.zeros(t.hi - t.lo, np.int64) for _ in range(3))
                for i in range(t.hi - t.lo):
                    own = lines.of(i)[filled[lines.first[i]:lines.first[i + 1]]]
                    n_lines[i], dup[i] = len(own), len(own) - len(set(own.tolist()))
                    if n_words[i] > width:
                        again[i] = _repeated(runs[words.first[i]:words.first[i + 1] - width + 1], width, n_words[i])
                rows.append(np.stack([n_words, chars, symbols, n_lines, dup, again], axis=1))
            table = np.concatenate(rows)
            yield put(batch, **{m: pa.array(table[:, k]) for k, m in enumerate(MEASURES)}).select(schema.names)

    return map_batches(docs, run, schema)


def _share(rule: str) -> Column:
    """The rule's share in hundredths, rounded up: it is above cutoff ``c`` exactly if this exceeds ``c``."""
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.least(F.ceil(F.lit(STEPS) * F.col(part) / F.col(whole)), F.lit(STEPS))).otherwise(0)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` draws that succeed with probability ``p``."""
    terms = (lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(p) + (n - i) * log1p(-p) for i in range(k + 1))
    return min(1.0, sum(exp(t) for t in terms))


def choose_cutoff(good: list[int], bad: list[int], risk: float, level: float) -> int:
    """Of the certified cutoffs, the one that rejects the most bad beyond good rows; ``STEPS`` rejects nothing.

    ``good[s]`` and ``bad[s]`` count labelled rows with share ``s``.
    """
    best, gain, total = STEPS, 0, sum(good)
    lost = caught = 0
    for cutoff in range(STEPS - 1, -1, -1):
        lost, caught = lost + good[cutoff + 1], caught + bad[cutoff + 1]
        if not total or lost > risk * total or binomial_tail(lost, total, risk) > level:
            break
        if caught - lost > gain:
            best, gain = cutoff, caught - lost
    return best


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum_col: str, id_col: str = "doc_id",
                label_col: str = "quality", risk: float = 0.03, error: float = 0.05) -> dict[str | None, dict[str, int]]:
    """Cutoffs (in hundredths) by stratum and rule.

    With probability 1 - ``error``, all rules together reject at most ``risk`` of
    the good documents (label 1) of every stratum. A stratum with too few
    labelled documents to show that has no cutoffs, and nothing of it is rejected.
    """
    known = labels.filter(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    rows = measured.join(known, id_col).select(F.col(stratum_col).alias("stratum"), "_label", F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), _share(r).cast("int").alias("share")) for r in RULES])).alias("x"))
    counts: dict = defaultdict(lambda: {r: ([0] * (STEPS + 1), [0] * (STEPS + 1)) for r in RULES})
    for stratum, label, rule, share, n in rows.groupBy("stratum", "_label", "x.rule", "x.share").count().collect():
        counts[stratum][rule][0 if label == 1 else 1][share] += n
    level = error / max(1, len(counts) * len(RULES))
    return {s: {r: choose_cutoff(*both, risk / len(RULES), level) for r, both in rules.items()} for s, rules in counts.items()}


def apply_cutoffs(measured: DataFrame, cutoffs: dict[str | None, dict[str, int]], stratum_col: str) -> DataFrame:
    """Append ``rejected_by``: the rules whose cutoff the document exceeds, none for an unknown stratum."""
    failed = []
    for rule in RULES:
        over = F.lit(False)
        for stratum, own in cutoffs.items():
            if own[rule] < STEPS:
                over = over | (F.col(stratum_col).eqNullSafe(F.lit(stratum)) & (_share(rule) > own[rule]))
        failed.append(F.when(over, F.lit(rule)))
    return measured.withColumn("rejected_by", F.array_compact(F.array(*failed)))
