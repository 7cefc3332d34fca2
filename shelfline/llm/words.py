"""Hash the words of whole Arrow text columns with numpy, without building Python strings.

A word is a maximal run of word bytes. Both word classes used here treat every
byte of a multi-byte UTF-8 character as part of a word, so working on bytes
gives the same words as working on characters. Each word gets a 64-bit hash:
the sum of ``T[byte] * M**position`` modulo 2**64, with random ``T`` and odd
``M``, then scrambled. All words of a group of texts are hashed in a few array
passes.

Memory stays bounded: texts are taken in groups of about 256 kB, and a
longer text is hashed in blocks cut between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_MULTIPLIER, 2 * GROUP_BYTES)
_INVERSE = _powers(pow(_MULTIPLIER, -1, 2**64), 2 * GROUP_BYTES)
_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U64) * _U64(_MULTIPLIER))


class Alphabet(NamedTuple):
    """The kind of each byte, or each code point, and its hash value; both are 0 outside words.

    A word is a maximal run of one kind.
    """

    kind: np.ndarray
    value: np.ndarray


def alphabet(separators: set[int], fold_case: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``fold_case`` treats A-Z as a-z."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    value = _BYTE_VALUE.copy()
    if fold_case:
        value[65:91] = value[97:123]
        is_word[65:91] = is_word[97:123]
    value[~is_word] = 0
    return Alphabet(is_word.astype(np.uint8), value)


_BLANKS = {0x20, *range(0x09, 0x0E)}
#: Everything but ASCII white space.
SPACED = alphabet(_BLANKS, fold_case=False)
SPACED_LOWER = alphabet(_BLANKS, fold_case=True)
#: ASCII letters and digits and all characters beyond ASCII.
ALNUM_LOWER = alphabet({b for b in range(128) if not chr(b).isalnum()}, fold_case=True)


class Words(NamedTuple):
    """Words of a group of texts: hashes, first bytes, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


class Texts(NamedTuple):
    """Texts ``lo`` to ``hi`` (exclusive) of a column: their bytes, and where each begins and ends."""

    lo: int
    hi: int
    data: np.ndarray
    bounds: np.ndarray


def text_groups(column: pa.Array) -> Iterator[Texts]:
    """Split a string column into runs of rows of about 256 kB; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    ends = np.frombuffer(offsets, dtype=width)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + GROUP_BYTES, side="right")) - 1)
        yield Texts(lo, hi, raw[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo])
        lo = hi


def _blocks(data: np.ndarray, kind: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long text between words; a word longer than a block stays whole."""
    lo, n = 0, len(data)
    while n - lo > 2 * GROUP_BYTES:
        hi = lo + GROUP_BYTES
        gaps = np.flatnonzero(kind[data[lo:hi]] == 0)
        while not gaps.size and hi < n:
            gaps = np.flatnonzero(kind[data[hi:hi + GROUP_BYTES]] == 0) + (hi - lo)
            hi += GROUP_BYTES
        cut = lo + int(gaps[-1]) + 1 if gaps.size else n
        yield lo, cut
        lo = cut
    if lo < n:
        yield lo, n


def hash_words(texts: Texts, letters: Alphabet) -> Words:
    """All words of a group of texts."""
    hashes, starts = [], []
    for lo, hi in _blocks(texts.data, letters.kind):
        part = texts.data[lo:hi]
        kind = letters.kind[part]
        inside = kind != 0
        begins = inside.copy()
        begins[1:] &= kind[1:] != kind[:-1]
        edges = texts.bounds[(texts.bounds > lo) & (texts.bounds < hi)] - lo
        begins[edges] = inside[edges]
        at = np.flatnonzero(begins)
        if at.size:
            size = hi - lo
            power, inverse = _POWER, _INVERSE
            if size > len(power):
                power = _powers(_MULTIPLIER, size)
                inverse = _powers(pow(_MULTIPLIER, -1, 2**64), size)
            sums = np.add.reduceat(letters.value[part] * power[:size], at)
            hashes.append(mix(sums * inverse[at]))
            starts.append(at + lo)
    h = np.concatenate(hashes) if hashes else np.zeros(0, _U64)
    s = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(h, s, np.searchsorted(s, texts.bounds))


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each bound and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; runs that cross into the next text must be left out by the caller."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, dtype=_U64)
    for k in range(n):
        out = (out + hashes[k:k + count]) * _U64(_MULTIPLIER)
    return mix(out)


def run_hash(hashes: np.ndarray) -> np.uint64:
    """Hash of a whole word sequence, distinct from the hash of any run of another length."""
    return ngrams(np.append(hashes, _U64(len(hashes))), len(hashes) + 1)[0]
