"""Token counts under a byte-pair vocabulary, by merging many words at once.

Texts are cut where no vocabulary piece can reach across: before a space that follows
other characters, and at characters the vocabulary lacks. The distinct pieces of a batch
lie end to end in one array of symbols. In each round every piece merges its best-ranked
pair (the leftmost of equals); pieces without a pair left drop out, and their symbols are
counted. Counts equal those of the vocabulary's own library.

Null and empty texts have no tokens. Rows with equal ids or texts are counted one by one.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import map_texts, read_table
from chromalog.llm.text import Memory, span_hashes, texts_of

LIMIT = 4096
#: Rounds grow with a piece's length; longer ones keep their pairs in a heap instead.
LONG = 100
_NEVER = np.int32(2**31 - 1)
_MARK = "▁"


class Vocabulary:
    """Pairs that may merge, with their rank, from the pieces of a sentencepiece BPE model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        normal = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i): (-model.get_score(i), i) for i in normal}
        if any(_MARK in p.lstrip(_MARK) for p in pieces):
            raise ValueError("a piece holds a space after other characters, so texts can't be cut at spaces")
        self.symbol = np.full(0x110000, -1, np.int32)
        for p, (_, i) in pieces.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        self.symbol[32] = self.symbol[ord(_MARK)]
        pairs = sorted(
            (pieces[p[:k]][1] << 32 | pieces[p[k:]][1], rank, i)
            for p, (rank, i) in pieces.items() for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces
        )
        ranks = sorted({rank for _, rank, _ in pairs})
        self.pairs = np.array([p for p, *_ in pairs], np.int64)
        self.ranks = np.searchsorted(ranks, [r for _, r, _ in pairs]).astype(np.int32)
        self.merged = np.array([i for *_, i in pairs], np.int32)
        #: ASCII characters outside the vocabulary: one byte token each, and no pair reaches across.
        self.alone = np.append(self.symbol[:128] < 0, np.zeros(128, bool))

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; _NEVER where it can't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], _NEVER), self.merged[at]


def _long_count(symbols: np.ndarray, vocabulary: Vocabulary) -> int:
    """Symbols that are left of one long piece, merged pair by pair from a heap."""
    n = len(symbols)
    s, after, before = symbols.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    rank, merged = vocabulary.look_up(symbols[:-1], symbols[1:])
    heap = [(r, i, s[i], s[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist(), strict=True)) if r != _NEVER]
    heapq.heapify(heap)
    alive = n
    while heap:
        _, i, x, y, m = heapq.heappop(heap)
        j = after[i]
        if s[i] != x or j >= n or s[j] != y:
            continue
        s[i], s[j], after[i] = m, -2, after[j]
        if after[j] < n:
            before[after[j]] = i
        alive -= 1
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n:
                r, k = vocabulary.look_up(np.array([s[a]]), np.array([s[b]]))
                if r[0] != _NEVER:
                    heapq.heappush(heap, (int(r[0]), a, s[a], s[b], int(k[0])))
    return alive


def merged_counts(symbols: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Symbols left of each piece (symbols[first[i]:first[i + 1]], none empty) once no pair can merge."""
    out = np.diff(first)
    for i in np.flatnonzero(out > LONG):
        out[i] = _long_count(symbols[first[i] : first[i + 1]], vocabulary)
    todo = np.flatnonzero((np.diff(first) > 1) & (np.diff(first) <= LONG))
    size = np.diff(first)[todo]
    start = np.cumsum(size) - size
    symbols = symbols[np.repeat(first[todo] - start, size) + np.arange(size.sum())]
    rank, merged = vocabulary.look_up(symbols, np.append(symbols[1:], -1)) if len(symbols) else (np.empty(0, np.int32),) * 2
    rank[start + size - 1] = _NEVER
    while len(todo):
        least = np.minimum.reduceat(rank, start)
        on = least != _NEVER
        if not on.all():
            out[todo[~on]] = size[~on]
            keep = np.repeat(on, size)
            symbols, rank, merged, todo, size, least = symbols[keep], rank[keep], merged[keep], todo[on], size[on], least[on]
            start = np.cumsum(size) - size
            if not len(todo):
                break
        hits = np.flatnonzero(rank == np.repeat(least, size))
        at = hits[np.searchsorted(hits, start)]
        symbols[at] = merged[at]
        ends = at + 1 == start + size - 1
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, rank, merged = symbols[keep], rank[keep], merged[keep]
        at -= np.arange(len(at))
        size -= 1
        start = np.cumsum(size) - size
        for left, there in ((at, ~ends), (at - 1, at > start)):
            left = left[there]
            rank[left], merged[left] = vocabulary.look_up(symbols[left], symbols[left + 1])
        rank[at[ends]] = _NEVER
    return out


def count_tokens(texts: DataFrame, model: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every row; ``model`` is a file all executors can read."""
    state: dict = {}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            state["vocabulary"], state["memory"] = Vocabulary(model), Memory(1_500_000)
        vocabulary = state["vocabulary"]
        data, at = texts_of(batch.column("text"))
        n_bytes = np.diff(at)
        mark = _MARK.encode()
        if mark in data.tobytes():  # the vocabulary takes this character for a space
            data, at = texts_of(pa.array([x.replace(mark, b" ") for x in (data[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True))], pa.large_binary()))
        full = at[1:] > at[:-1]
        data = np.insert(data, at[:-1][full], 32)
        at = at + np.concatenate([[0], np.cumsum(full)])
        alone, space = vocabulary.alone[data], data == 32
        edge = np.zeros(len(data) + 1, bool)
        edge[at] = True
        edge[1:-1] |= space[1:] & ~space[:-1] | alone[1:] | alone[:-1]
        cuts = np.flatnonzero(edge)
        start, end = cuts[:-1], cuts[1:]
        word = ~alone[start] if len(start) else np.empty(0, bool)
        n = np.ones(len(start), np.int64)
        keys, one, which = np.unique(span_hashes(data, start[word], end[word]), return_index=True, return_inverse=True)

        def compute(new: np.ndarray) -> np.ndarray:
            a, b = start[word][one[new]], end[word][one[new]]
            size = b - a
            raw = data[np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())]
            code = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            heads = np.flatnonzero((raw & 0xC0) != 0x80)
            first = np.searchsorted(heads, np.concatenate([[0], np.cumsum(size)]))
            symbols = vocabulary.symbol[code]
            extra = np.where(symbols < 0, np.diff(np.append(heads, len(raw))) - 1, 0)  # bytes of characters outside the vocabulary
            spare = np.concatenate([[0], np.cumsum(extra)])
            return (merged_counts(symbols, first, vocabulary) + spare[first[1:]] - spare[first[:-1]]).astype(np.int64) if len(new) else np.empty(0, np.int64)

        n[word] = state["memory"].look_up(keys, compute)[which]
        total = np.concatenate([[0], np.cumsum(n)])
        own = np.searchsorted(start, at)
        return pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": n_bytes, "n_tokens": total[own[1:]] - total[own[:-1]]})

    return map_texts(texts.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, n_bytes long, n_tokens long")


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document under piece_bpe_32k.model, and whether they exceed a context of LIMIT."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model).withColumn("over_limit", F.col("n_tokens") > LIMIT)
