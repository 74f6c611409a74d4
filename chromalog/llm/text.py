"""Words and hashes of whole document batches, computed on Arrow buffers with numpy.

A word is a run of bytes other than the six ASCII white-space bytes (tab to carriage
return, and space). Hashes see A-Z as a-z. Equal words have equal hashes in every
process, so hashes can be shuffled and joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit words that spreads every input bit."""
    x = np.asarray(x, U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = mix(np.arange(1, 257, dtype=U64) * U64(_BASE))
#: Byte codes for span_hashes that take A-Z as a-z.
FOLDED = _BYTES.copy()
FOLDED[65:91] = _BYTES[97:123]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 1, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


_POW: list[np.ndarray] = []


def _tables() -> list[np.ndarray]:
    if not _POW:
        _POW.extend([_powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))])
    return _POW


class Texts(NamedTuple):
    """The bytes of a batch's texts, end to end; text i is data[at[i]:at[i + 1]]."""

    data: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Words of a batch; those of text i are numbered first[i] to first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Null texts count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return Texts(raw[at[0] : at[-1]], at - at[0])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, table: np.ndarray | None = _BYTES) -> np.ndarray:
    """Hash of each span of ``data``: bytes coded by ``table``, or 64-bit values if that is None.

    Starts must not decrease. Memory stays small however long the spans are.
    """
    power, inverse = _tables()
    out = np.zeros(len(start), U64)
    i = 0
    while i < len(start):
        base = int(start[i])
        j = int(np.searchsorted(start, base + _BLOCK))
        fits = end[i:j] <= base + _BLOCK
        if not fits.all():
            j = i + int(np.argmin(fits))
        if j == i:  # longer than a block: a hash of its blocks' hashes
            cut = np.arange(base, int(end[i]), _BLOCK - 1)
            parts = span_hashes(data, cut, np.minimum(cut + _BLOCK - 1, int(end[i])), table)
            out[i] = np.bitwise_xor.reduce(mix(parts + np.arange(len(parts), dtype=U64)))
            i += 1
            continue
        top = int(end[i:j].max())
        codes = data[base:top] if table is None else table[data[base:top]]
        sums = np.zeros(top - base + 1, U64)
        np.cumsum(codes * power[: top - base], out=sums[1:])
        a, b = start[i:j] - base, end[i:j] - base
        out[i:j] = (sums[b] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def words_of(texts: Texts, fold: bool = True) -> Words:
    """All words; ``fold`` makes hashes blind to the case of A-Z."""
    data, at = texts
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = at[:-1][at[1:] > at[:-1]]
    begins[full] = inside[full]
    last = at[1:][at[1:] > at[:-1]] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, np.searchsorted(start, at), span_hashes(data, start, end, FOLDED if fold else _BYTES))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive values (len - n + 1 of them)."""
    if len(hashes) < n:
        return np.empty(0, U64)
    out = np.zeros(len(hashes) - n + 1, U64)
    for j in range(n):
        out = out * U64(_BASE) + hashes[j : len(hashes) - n + 1 + j]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """Text number of each item, from the items' first numbers per text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-word shingles of each text, end to end, and their offsets.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    count = np.diff(words.first)
    doc = owners(words.first)
    runs = run_hashes(words.hash, n)
    ok = doc[: len(runs)] == doc[n - 1 :] if len(runs) else np.empty(0, bool)
    who, what = doc[: len(runs)][ok], runs[ok]
    short = np.flatnonzero((count > 0) & (count < n))
    if len(short):
        whole = np.zeros(len(short), U64)
        for j in range(n):
            there = count[short] > j
            whole[there] = whole[there] * U64(_BASE) + words.hash[words.first[short[there]] + j]
        who, what = np.concatenate([who, short]), np.concatenate([what, mix(whole + count[short].astype(U64))])
    order = np.lexsort((what, who))
    who, what = who[order], what[order]
    new = np.ones(len(who), bool)
    new[1:] = (who[1:] != who[:-1]) | (what[1:] != what[:-1])
    who, what = who[new], what[new]
    return what, np.searchsorted(who, np.arange(len(count) + 1))


def slices(at: np.ndarray, most: int = 4 << 20):
    """Ranges of texts of about ``most`` bytes each; a longer text stands alone."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, j
        i = j


class Memory:
    """What a task has worked out for hashed words, up to ``most`` of them."""

    def __init__(self, most: int = 400_000):
        self.most, self.keys, self.values = most, np.empty(0, U64), np.empty(0, object)

    def look_up(self, keys: np.ndarray, compute) -> np.ndarray:
        """Values of distinct sorted keys; ``compute`` gets the positions of those not known."""
        if not len(keys):
            return np.empty(0, self.values.dtype)
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        new = np.flatnonzero(~known)
        fresh = compute(new)
        out = np.empty(len(keys), fresh.dtype)
        out[known] = self.values[at[known]]
        out[new] = fresh
        if len(new) and len(self.keys) + len(new) <= self.most:
            keys, values = np.concatenate([self.keys, keys[new]]), np.concatenate([self.values.astype(fresh.dtype), fresh])
            order = np.argsort(keys)
            self.keys, self.values = keys[order], values[order]
        return out
