"""Removal of every byte under a string of LENGTH bytes that also starts elsewhere.

A suffix sort by difference cover, carried no deeper than the LENGTH bytes that matter:

1. Suffixes are sampled at offsets whose remainder by PERIOD lies in COVER. For any two
   offsets some shift below PERIOD takes both to sampled ones, so two equal strings of
   LENGTH bytes always hold two aligned samples with equal tuples of TUPLE bytes.
2. The sampled tuples of all texts are sorted in buckets, and equal neighbours share a name.
3. Only suffixes with a repeated name close enough remain. They are named by their first
   LENGTH bytes, merged from all texts, and sorted; equal neighbours are repeated strings.

Names of strings are 64-bit hashes; a bucket's size stays the same as data grows, and so does the
chance that two different strings in it share one (about one in ten million). Batches of
texts exchange sorted arrays of distinct names with the buckets and get a bit back for
each, so a string found in very many texts counts once a batch. Null and empty texts have
no bytes. Rows that repeat an id or text are texts of their own, and so repeat each other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import map_texts, read_table
from chromalog.llm.text import Texts, span_hashes, texts_of
from chromalog.session import materialize

LENGTH = 200
#: A perfect difference set: every remainder is the difference of two members.
PERIOD, COVER = 133, (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)
TUPLE = LENGTH - PERIOD + 1
#: Names in a bucket, about.
BUCKET = 1_000_000


def batches_of(documents: DataFrame) -> DataFrame:
    """Texts in numbered batches, compressed, so that every step sees the same batches."""
    state = {"n": 0}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch.column("text"))
        state["n"] += 1
        number = (TaskContext.get().partitionId() << 32) + state["n"]
        return pa.record_batch({
            "batch": [number], "ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), "at": pa.array([texts.at.tolist()], pa.list_(pa.int64())),
            "text": pa.array([zstandard.compress(texts.data.tobytes(), 3)], pa.binary()),
        })

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), work, "batch long, ids array<long>, at array<long>, text binary", most=8 << 20)


def unpacked(row: dict) -> Texts:
    return Texts(np.frombuffer(zstandard.decompress(row["text"]), np.uint8), np.array(row["at"]))


def sampled(texts: Texts) -> np.ndarray:
    """Positions of the cover's suffixes that have a whole tuple in their text."""
    offsets = (np.arange(0, int(np.diff(texts.at).max(initial=0)) + 1, PERIOD)[:, None] + np.array(COVER)).ravel()
    return np.concatenate([a + offsets[: np.searchsorted(offsets, b - a - TUPLE, "right")] for a, b in zip(texts.at[:-1], texts.at[1:], strict=True)] or [np.empty(0, np.int64)])


def sample_names(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Names of the sampled tuples, cut to 48 bits: one shared by chance only adds a candidate."""
    return span_hashes(texts.data, positions, positions + TUPLE) & ~np.uint64(0xFFFF)


def candidates(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """Suffixes of LENGTH bytes or more with one of ``positions`` less than PERIOD bytes on."""
    change = np.zeros(len(texts.data) + 1, np.int32)
    own = np.searchsorted(texts.at, positions, "right") - 1
    first = np.maximum(positions - PERIOD + 1, texts.at[own])
    last = np.minimum(positions, texts.at[own + 1] - LENGTH)
    ok = last >= first
    np.add.at(change, first[ok], 1)
    np.add.at(change, last[ok] + 1, -1)
    return np.flatnonzero(np.cumsum(change[:-1]))


def pack_names(names: np.ndarray) -> bytes:
    """Sorted names as differences, byte by byte: the high bytes are mostly zero and compress."""
    return zstandard.compress(np.diff(names, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_names(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def cuts(names: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's range of names begins among the sorted names, and the end."""
    borders = np.array([(k << 64) // buckets for k in range(buckets)], np.uint64)
    return np.append(np.searchsorted(names, borders), len(names))


def repeated(named: DataFrame) -> DataFrame:
    """(batch, found): for each of a batch's names, in order, a bit that says if it occurs again."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        names = [unpack_names(x) for x in rows["names"]]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(n)).astype(bool) for x, n in zip(rows["twice"], names, strict=True)]
        every = np.sort(np.concatenate([*names, *(n[t] for n, t in zip(names, twice, strict=True))]))
        again = np.unique(every[1:][every[1:] == every[:-1]])
        bits = [np.packbits(again[np.minimum(np.searchsorted(again, n), len(again) - 1)] == n if len(again) else np.zeros(len(n), bool)).tobytes() for n in names]
        return pd.DataFrame({"batch": rows["batch"], "bucket": rows["bucket"], "bits": bits})

    found = named.groupBy("bucket").applyInPandas(compare, "batch long, bucket int, bits binary")
    return found.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("bucket", "bits"))).alias("found"))


def marked(names: np.ndarray, found: list[dict] | None, buckets: int) -> np.ndarray:
    """Which of the sorted distinct names the buckets have found again."""
    out, at = np.zeros(len(names), bool), cuts(names, buckets)
    for x in found or []:
        a, b = at[x["bucket"]], at[x["bucket"] + 1]
        out[a:b] = np.unpackbits(np.frombuffer(x["bits"], np.uint8), count=b - a)
    return out


def name_rows(batch: int, names: np.ndarray, counts: np.ndarray, buckets: int) -> pa.RecordBatch:
    at = cuts(names, buckets)
    full = np.flatnonzero(np.diff(at))
    parts = [slice(at[k], at[k + 1]) for k in full]
    return pa.record_batch({
        "batch": np.full(len(full), batch), "bucket": full.astype(np.int32), "names": pa.array([pack_names(names[p]) for p in parts], pa.binary()),
        "twice": pa.array([np.packbits(counts[p] > 1).tobytes() for p in parts], pa.binary()),
    })


def without_repeated_bytes(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (the bytes that stay) of every row."""
    texts = materialize(batches_of(documents))
    size = texts.agg(F.sum(F.element_at("at", -1))).first()[0] or 0
    few, many = (max(1, int(size * share / BUCKET)) for share in (len(COVER) / PERIOD, 0.25))
    kind = "batch long, bucket int, names binary, twice binary"

    def tuples(batches):
        for batch in batches:
            for row in batch.to_pylist():
                part = unpacked(row)
                at = sampled(part)
                yield name_rows(row["batch"], *np.unique(sample_names(part, at), return_counts=True), few)

    def remaining(row: dict) -> tuple[Texts, np.ndarray, np.ndarray]:
        part = unpacked(row)
        at = sampled(part)
        names, which = np.unique(sample_names(part, at), return_inverse=True)
        left = candidates(part, at[marked(names, row["samples"], few)[which]])
        return part, left, span_hashes(part.data, left, left + LENGTH)

    def suffixes(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield name_rows(row["batch"], *np.unique(remaining(row)[2], return_counts=True), many)

    def cut(batches):
        for batch in batches:
            for row in batch.to_pylist():
                part, left, hashes = remaining(row)
                names, which = np.unique(hashes, return_inverse=True)
                start = left[marked(names, row["strings"], many)[which]]
                change = np.zeros(len(part.data) + 1, np.int32)
                change[start] += 1
                change[start + LENGTH] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows = []
                for doc, a, b in zip(row["ids"], part.at[:-1].tolist(), part.at[1:].tolist(), strict=True):
                    own = gone[a:b]
                    rows.append((doc, b - a, int(own.sum()), int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()), part.data[a:b][~own].tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), KINDS, strict=True)], NAMES)

    samples = materialize(repeated(texts.mapInArrow(tuples, kind)).withColumnRenamed("found", "samples"))
    left = texts.join(samples, "batch", "left")
    strings = repeated(left.mapInArrow(suffixes, kind)).withColumnRenamed("found", "strings")
    return left.join(strings, "batch", "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


NAMES, KINDS = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 4 + [pa.binary()]


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that repeat elsewhere, and a checksum of what is left."""
    found = without_repeated_bytes(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
