"""Benchmark passages in documents, found by latent semantic retrieval.

1. Benchmark items are cut into passages of up to WINDOW words. These become TF-IDF vectors
   over their words, weighted by how many documents hold each word. They are taken in blocks of BLOCK_ITEMS; a randomised singular value
   decomposition of each block, run as Spark tasks, gives its latent space.
2. Overlapping windows of every document are folded into each space. Items with a passage
   whose cosine to a window is MIN_COSINE or more are candidates.
3. A candidate counts if the longest common subsequence of words covers MIN_COMMON of the
   item, and MIN_ANSWER of its answer (the ``answer`` column, or else its last sentence),
   so edited and reordered copies are caught and texts on one topic are not. Without an
   ``answer``, NEAR_VERBATIM of the item is enough, whichever part is missing.

Null and empty texts and items match nothing. Equal items are each reported. The model of
GROUP_BLOCKS blocks is held in memory at once; a larger benchmark takes more passes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import map_texts, read_table
from chromalog.llm.text import Texts, owners, texts_of, words_of
from chromalog.session import materialize

BLOCK_ITEMS, GROUP_BLOCKS, RANK = 256, 16, 256
WINDOW, STRIDE = 32, 12
MIN_COSINE, MIN_COMMON, MIN_ANSWER, NEAR_VERBATIM = 0.45, 0.6, 0.5, 0.8


def item_words(benchmark: DataFrame) -> DataFrame:
    """item_id, the item's word hashes in order, how many of the last are its answer, and whether that was given."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, given = texts_of(batch.column("text")), texts_of(batch.column("answer"))
        words, own = words_of(texts), words_of(given)
        rows, tails = [], []
        for i in range(batch.num_rows):
            a, b = words.first[i], words.first[i + 1]
            stops = np.flatnonzero(np.isin(texts.data[words.end[a:b] - 1], np.frombuffer(b".?!", np.uint8))[:-1]) if b > a else []
            extra = own.hash[own.first[i] : own.first[i + 1]]
            rows.append(np.concatenate([words.hash[a:b], extra]).view(np.int64))
            tails.append(len(extra) or b - a - (stops[-1] + 1 if len(stops) else 0))
        return pa.record_batch({"item_id": batch.column("item_id"), "words": pa.array(rows, pa.list_(pa.int64())), "tail": pa.array(tails, pa.int64()), "given": pa.array(np.diff(own.first) > 0)})

    items = benchmark.select(F.col("item_id").cast("long"), "text", answer.alias("answer"))
    return map_texts(items, work, "item_id long, words array<long>, tail long, given boolean").where("size(words) > 0")


def member(sorted_terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of each hash among the terms, or -1. A small table first drops most others."""
    if not len(sorted_terms):
        return np.full(len(hashes), -1)
    shift = np.uint64(64 - 18)
    there = np.zeros(1 << 18, bool)
    there[sorted_terms >> shift] = True
    out = np.full(len(hashes), -1)
    maybe = np.flatnonzero(there[hashes >> shift])
    at = np.minimum(np.searchsorted(sorted_terms, hashes[maybe]), len(sorted_terms) - 1)
    hit = sorted_terms[at] == hashes[maybe]
    out[maybe[hit]] = at[hit]
    return out


def document_counts(documents: DataFrame, terms: np.ndarray) -> tuple[np.ndarray, int]:
    """Documents that hold each term, and all documents."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = words_of(texts_of(batch.column("text")))
        at = member(terms, words.hash)
        n = np.bincount(np.unique(owners(words.first)[at >= 0] * len(terms) + at[at >= 0]) % max(len(terms), 1), minlength=len(terms))
        held = np.flatnonzero(n)
        return pa.record_batch({"term": np.append(held, -1), "n": np.append(n[held], batch.num_rows)})

    found = map_texts(documents.select("text"), count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(terms) + 1)
    out[found["term"].to_numpy(int)] = found["n"].to_numpy(int)
    return out[:-1], int(out[-1])


def latent_spaces(items: DataFrame, terms: np.ndarray, idf: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Per block: its passages' item ids, its terms, their coordinates, the passages' unit vectors and lengths."""

    def decompose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item_id")
        cut = [(i, p) for i, w in zip(rows["item_id"], rows["words"], strict=True) for p in np.array_split(np.asarray(w, np.int64), -(-len(w) // WINDOW))]
        return pd.concat([space(*zip(*cut[k : k + BLOCK_ITEMS], strict=True)) for k in range(0, len(cut), BLOCK_ITEMS)])

    def space(ids: tuple[int, ...], passages: tuple[np.ndarray, ...]) -> pd.DataFrame:
        at = [np.searchsorted(terms, w.view(np.uint64)) for w in passages]
        own, column = np.unique(np.concatenate(at), return_inverse=True)
        a = np.zeros((len(ids), len(own)))
        np.add.at(a, (np.repeat(np.arange(len(ids)), [len(x) for x in at]), column), idf[own][column])
        size = np.linalg.norm(a, axis=1, keepdims=True)
        a /= size
        rank = min(RANK, *a.shape)
        sample = a @ np.random.default_rng(7).standard_normal((a.shape[1], min(rank + 8, a.shape[1])))
        for _ in range(2):
            sample = a @ (a.T @ np.linalg.qr(sample)[0])
        basis = np.linalg.svd(np.linalg.qr(sample)[0].T @ a, full_matrices=False)[2][:rank]
        query = a @ basis.T
        query /= np.linalg.norm(query, axis=1, keepdims=True)
        pack = lambda x: np.ascontiguousarray(x, np.float32).tobytes()
        return pd.DataFrame({"ids": [list(ids)], "own": [own.tolist()], "basis": [pack(basis.T * idf[own][:, None])], "query": [pack(query)], "size": [size[:, 0].tolist()]})

    found = items.groupBy("block").applyInPandas(decompose, "ids array<long>, own array<long>, basis binary, query binary, size array<double>").collect()
    shaped = lambda raw, n: np.frombuffer(raw, np.float32).reshape(n, -1)
    return [(np.array(r.ids), np.array(r.own), shaped(r.basis, len(r.own)), shaped(r.query, len(r.ids)), np.array(r.size)) for r in found]


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, a row of the usual table at a time as bits."""
    masks: dict[int, int] = {}
    for i, x in enumerate(a):
        masks[x] = masks.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        both = row & masks.get(x, 0)
        row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def hopeful(low: np.ndarray, high: np.ndarray, weight: np.ndarray, reach: np.ndarray, shortest: float) -> np.ndarray:
    """Windows that could reach MIN_COSINE with an item of a space; only these are folded into it.

    Windows are ranges of known words; ``weight`` and ``reach`` are running sums over these. A word's
    reach is its part in the product with the item that it speaks for most, so no item has more.
    """
    squared, most = weight[high] - weight[low], reach[high] - reach[low]
    # A window lighter than this is too short of an item's telling words.
    heavy = squared >= (0.7 * MIN_COSINE * shortest) ** 2
    # The last thousandth is for rounding.
    return np.flatnonzero(heavy & (most >= 0.999 * MIN_COSINE * np.minimum(np.sqrt(squared), shortest)))


def matches(texts: Texts, terms: np.ndarray, idf: np.ndarray, spaces: list, items: dict[int, tuple[list[int], int, bool]]) -> list[tuple[int, int, float, float]]:
    """(text, item, cosine, share of the item in common) of all leaked items, once per text."""
    words = words_of(texts)
    at = member(terms, words.hash)
    hits = np.flatnonzero(at >= 0)
    n = np.diff(words.first)
    windows = np.maximum(-(-(n - WINDOW) // STRIDE) + 1, (n > 0).astype(int))
    doc = np.repeat(np.arange(len(n)), windows)
    start = words.first[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
    end = np.minimum(start + WINDOW, words.first[doc + 1])
    low, high = np.searchsorted(hits, start), np.searchsorted(hits, end)
    weight = np.concatenate([[0.0], np.cumsum(idf[at[hits]] ** 2)])
    found: dict[tuple[int, int], tuple[float, float]] = {}
    for ids, own, basis, query, length in spaces:
        place = np.full(len(terms), -1)
        place[own] = np.arange(len(own))
        reach = np.append(np.maximum((basis @ query.T).max(axis=1), 0), 0)[place[at[hits]]]
        some = hopeful(low, high, weight, np.concatenate([[0.0], np.cumsum(reach, dtype=float)]), length.min())
        for part in np.array_split(some, -(-len(some) // 2000) or 1):
            size = high[part] - low[part]
            if not size.sum():
                continue
            term = at[hits[np.repeat(low[part] - np.cumsum(size) + size, size) + np.arange(size.sum())]]
            rows = np.where((place[term] >= 0)[:, None], basis[place[term]], 0)
            vectors = np.add.reduceat(rows, np.cumsum(size) - size, axis=0)
            norm = np.sqrt(weight[high[part]] - weight[low[part]])
            # An item shorter than the window is compared with the part that could be the item.
            cosine = np.minimum(vectors @ query.T / np.minimum(norm[:, None], length), 1.0)
            near_w, near_q = np.nonzero(cosine >= MIN_COSINE)
            best: dict[tuple[int, int], float] = {}
            for w, item, c in zip(near_w.tolist(), ids[near_q].tolist(), cosine[near_w, near_q].tolist(), strict=True):
                best[w, item] = max(c, best.get((w, item), 0.0))
            for (w, item), c in best.items():
                d = int(doc[part[w]])
                if found.get((d, item), (0, 0))[1] == 1:
                    continue
                seen, tail, given = items[item]
                reach = max(len(seen), WINDOW)
                near = words.hash[max(words.first[d], start[part[w]] - reach) : min(words.first[d + 1], end[part[w]] + reach)].tolist()
                common = common_subsequence(seen, near) / len(seen)
                if common < MIN_COMMON or common <= found.get((d, item), (0, 0))[1]:
                    continue
                if common >= NEAR_VERBATIM and not given or common_subsequence(seen[-tail:], near) >= MIN_ANSWER * tail:
                    found[d, item] = c, common
    return [(d, i, *x) for (d, i), x in sorted(found.items())]


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, cosine, common): every document with every benchmark item it holds."""
    spark = documents.sparkSession
    items = item_words(benchmark)
    passages = items.agg(F.sum(F.ceil(F.size("words") / WINDOW))).first()[0] or 0
    blocks = items.select(F.pmod(F.xxhash64("item_id"), F.lit(-(-max(passages, 1) // (BLOCK_ITEMS // 2)))).alias("block"), "*")
    blocks = materialize(blocks)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    kind = "doc_id long, item_id long, cosine double, common double"
    out = spark.createDataFrame([], kind)
    numbers = sorted(r.block for r in blocks.select("block").distinct().collect())
    for i in range(0, len(numbers), GROUP_BLOCKS):
        group = blocks.where(F.col("block").isin(numbers[i : i + GROUP_BLOCKS]))
        known = {r.item_id: ([x % (1 << 64) for x in r.words], r.tail, r.given) for r in group.collect()}
        terms = np.unique(np.array([x for w, *_ in known.values() for x in w], np.uint64))
        counts, n = document_counts(documents, terms)
        idf = np.log((n + 1) / (counts + 1)) + 0.01
        spaces = latent_spaces(group, terms, idf)

        def work(batch: pa.RecordBatch, terms=terms, idf=idf, spaces=spaces, known=known) -> pa.RecordBatch | None:
            found = matches(texts_of(batch.column("text")), terms, idf, spaces, known)
            if not found:
                return None
            doc, item, cosine, common = zip(*found, strict=True)
            return pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(doc)), "item_id": pa.array(item), "cosine": pa.array(cosine), "common": pa.array(common)})

        out = out.union(map_texts(documents, work, kind))
    return out


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item; rows without doc_id stay."""
    return documents.join(materialize(leaks(documents, benchmark).select("doc_id").distinct()), "doc_id", "left_anti").select(documents.columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
