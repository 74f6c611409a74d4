"""Removal of lines that an earlier document holds, by sharded perfect-hash arrays.

1. Every batch of texts lists its distinct lines as hashes, with the smallest doc_id and the
   number of documents that hold each. Sums over all batches give the lines of two or more.
2. Those lines are dealt to shards by ranges of their hash. A minimal perfect hash numbers a
   shard's lines without storing them, some 4 bits a line. Arrays in that order hold a
   fingerprint, the first document and the number of documents of each line.
3. Batches probe the arrays with their own distinct lines, so a line that is everywhere is
   asked for once a batch. A line that isn't in them fails the fingerprint.

Lines are compared without white space at both ends and blind to the case of A-Z. Those with
fewer than SHORTEST characters always stay. Equal lines are told from others by 128 bits.
Null and empty texts are one empty line. A document that repeats its own line keeps all of
them. Rows that repeat a doc_id count as one document, and rows without one as one
document after all others.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.repeated_bytes import batches_of, unpacked
from chromalog.llm.tasks import read_table
from chromalog.llm.text import FOLDED, U64, Texts, mix, owners, span_hashes
from chromalog.session import materialize

SHORTEST = 10
#: Bytes of text for each shard, which bounds its lines.
SHARD_BYTES = 32 << 20
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A second, independent set of byte codes.
MARKS = mix(FOLDED + U64(0x5851F42D4C957F2D))
#: The doc_id of rows without one.
LAST = np.iinfo(np.int64).max


class PerfectHash(NamedTuple):
    """Numbers from 0 for a fixed set of keys; any other key gets one of them too.

    Keys go to places of a table. Those alone in theirs are numbered in order of place, and
    the others go on to the next, smaller table. ``bits`` marks the taken places of all tables.
    """

    bits: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def place(lines: np.ndarray, marks: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(lines + U64(level) * (marks | U64(1))) % U64(size)).astype(np.int64)

    @classmethod
    def of(cls, lines: np.ndarray, marks: np.ndarray) -> PerfectHash:
        """``lines`` and ``marks`` hold the two halves of distinct keys."""
        tables = []
        while len(lines):
            size = 64 * -(-2 * len(lines) // 64)
            at = cls.place(lines, marks, len(tables), size)
            alone = np.bincount(at, minlength=size) == 1
            tables.append(alone)
            lines, marks = lines[~alone[at]], marks[~alone[at]]
        return cls(np.packbits(np.concatenate(tables or [np.empty(0, bool)]), bitorder="little"), np.array([len(t) for t in tables], np.int64))

    def __call__(self, lines: np.ndarray, marks: np.ndarray) -> np.ndarray:
        blocks = self.bits.view(np.uint64)
        before = np.cumsum(np.bitwise_count(blocks), dtype=np.int64) - np.bitwise_count(blocks)
        out, left, base = np.zeros(len(lines), np.int64), np.arange(len(lines)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + self.place(lines[left], marks[left], level, size)
            block, bit = blocks[at >> 6], (at & 63).astype(np.uint64)
            taken = (block >> bit) & U64(1) == 1
            rank = before[at >> 6] + np.bitwise_count(block & ((U64(1) << bit) - U64(1)))
            out[left[taken]] = rank[taken]
            left, base = left[~taken], base + size
        return out


class Lines(NamedTuple):
    """Lines of a batch; those of text i are numbered first[i] to first[i + 1].

    ``long`` numbers the lines that are compared. ``names`` and ``marks`` are the two hashes of
    the distinct ones in order, and ``which`` says which of them each is.
    """

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    long: np.ndarray
    which: np.ndarray
    names: np.ndarray
    marks: np.ndarray


def lines_of(texts: Texts) -> Lines:
    data, at = texts
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, at[1:]]), kind="stable")
    first = np.searchsorted(breaks, at) + np.arange(len(at))
    full = np.append(np.flatnonzero(~SPACE[data]), len(data))
    a = np.minimum(full[np.searchsorted(full, start)], end)
    last = np.searchsorted(full, end)
    b = np.maximum(np.where(last > 0, full[last - 1] + 1, 0), a)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    long = np.flatnonzero(characters[b] - characters[a] >= SHORTEST)
    a, b = a[long], b[long]
    names, one, which = np.unique(span_hashes(data, a, b, FOLDED), return_index=True, return_inverse=True)
    return Lines(start, end, first, long, which, names, span_hashes(data, *(x[np.sort(one)] for x in (a, b)), MARKS)[np.argsort(np.argsort(one))])


def shards_of(names: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each name; they rise together."""
    return ((names >> U64(32)) * U64(shards) >> U64(32)).astype(np.int32)


def ids_of(row: dict) -> np.ndarray:
    return np.array([LAST if i is None else i for i in row["ids"]], np.int64)


def line_index(batches: DataFrame, shards: int) -> DataFrame:
    """One row of arrays for each shard that has lines of two or more documents."""

    def count(rows):
        for batch in rows:
            for row in batch.to_pylist():
                lines, ids = lines_of(unpacked(row)), ids_of(row)
                holder = ids[owners(lines.first)[lines.long]]
                order = np.lexsort((holder, lines.which))
                which, holder = lines.which[order], holder[order]
                new = np.append(True, (which[1:] != which[:-1]) | (holder[1:] != holder[:-1]))[: len(which)]
                first = np.searchsorted(which, np.arange(len(lines.names)))
                yield pa.record_batch({
                    "shard": shards_of(lines.names, shards), "name": lines.names.view(np.int64), "mark": lines.marks.view(np.int64),
                    "first": holder[first], "last": holder[np.searchsorted(which, np.arange(len(lines.names)), "right") - 1], "documents": np.bincount(which[new], minlength=len(lines.names)),
                })

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        names, marks = (rows[c].to_numpy().view(np.uint64) for c in ("name", "mark"))
        numbers = PerfectHash.of(names, marks)
        order = np.argsort(numbers(names, marks))
        arrays = {"bits": numbers.bits, "sizes": numbers.sizes, "marks": marks[order], "first": rows["first"].to_numpy()[order], "documents": rows["documents"].to_numpy()[order]}
        return pd.DataFrame([{"shard": rows["shard"].iloc[0], **{k: v.tobytes() for k, v in arrays.items()}}])

    found = batches.mapInArrow(count, "shard int, name long, mark long, first long, last long, documents long")
    shared = found.groupBy("shard", "name", "mark").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("documents").alias("documents")).where("first < last")
    return shared.drop("last").groupBy("shard").applyInPandas(build, "shard int, bits binary, sizes binary, marks binary, first binary, documents binary")


def probe(batches: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """(batch, found): for each of a batch's distinct lines, in order and by shard, its first document and how many hold it."""

    def ask(rows):
        for batch in rows:
            for row in batch.to_pylist():
                lines = lines_of(unpacked(row))
                full, at = np.unique(shards_of(lines.names, shards), return_index=True)
                parts = [slice(a, b) for a, b in zip(at, np.append(at[1:], len(lines.names)), strict=True)]
                yield pa.record_batch({
                    "batch": np.full(len(full), row["batch"]), "shard": full,
                    "names": pa.array([lines.names[p].tobytes() for p in parts], pa.binary()), "marks": pa.array([lines.marks[p].tobytes() for p in parts], pa.binary()),
                })

    def answer(asked: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(arrays):
            own = arrays.iloc[0]
            read = lambda column, kind: np.frombuffer(own[column], kind)
            numbers = PerfectHash(read("bits", np.uint8), read("sizes", np.int64))
            known, first, documents = read("marks", np.uint64), read("first", np.int64), read("documents", np.int64)
            for batch, shard, names, marks in zip(asked["batch"], asked["shard"], asked["names"], asked["marks"], strict=True):
                marks = np.frombuffer(marks, np.uint64)
                slot = numbers(np.frombuffer(names, np.uint64), marks)
                there = np.flatnonzero(known[slot] == marks)
                if len(there):
                    slot = slot[there]
                    out.append((batch, shard, there.astype(np.int32).tobytes(), first[slot].tobytes(), documents[slot].tobytes()))
        return pd.DataFrame(out, columns=["batch", "shard", "lines", "first", "documents"])

    asked = batches.mapInArrow(ask, "batch long, shard int, names binary, marks binary")
    answers = asked.groupBy("shard").cogroup(index.groupBy("shard")).applyInPandas(answer, "batch long, shard int, lines binary, first binary, documents binary")
    return answers.groupBy("batch").agg(F.collect_list(F.struct("shard", "lines", "first", "documents")).alias("found"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """doc_id, n_lines, n_dropped, most_documents and kept of every row.

    ``kept`` is the text without the dropped lines. ``most_documents`` is the largest number of
    documents that hold one of them, which tells boilerplate from a chance repeat; 0 without any.
    """
    batches = materialize(batches_of(documents))
    size = batches.agg(F.sum(F.element_at("at", -1))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES

    def cut(rows):
        for batch in rows:
            for row in batch.to_pylist():
                texts, ids = unpacked(row), ids_of(row)
                lines = lines_of(texts)
                first, documents = np.full(len(lines.names), LAST), np.zeros(len(lines.names), np.int64)
                shard = shards_of(lines.names, shards)
                for x in row["found"] or []:
                    here = np.searchsorted(shard, x["shard"]) + np.frombuffer(x["lines"], np.int32)
                    first[here], documents[here] = np.frombuffer(x["first"], np.int64), np.frombuffer(x["documents"], np.int64)
                owner = owners(lines.first)
                drop, holders = np.zeros(len(lines.start), bool), np.zeros(len(lines.start), np.int64)
                drop[lines.long] = first[lines.which] < ids[owner[lines.long]]
                holders[lines.long] = documents[lines.which]
                holders[~drop] = 0
                raw, out = texts.data.tobytes(), []
                count = np.add.reduceat(drop.astype(np.int64), lines.first[:-1])
                for i in range(len(ids)):
                    kept = raw[texts.at[i] : texts.at[i + 1]]
                    if count[i]:
                        own = np.flatnonzero(~drop[lines.first[i] : lines.first[i + 1]]) + lines.first[i]
                        kept = b"\n".join(raw[a:b] for a, b in zip(lines.start[own], lines.end[own], strict=True))
                    out.append(kept)
                yield pa.record_batch({
                    "doc_id": pa.array(row["ids"], pa.int64()), "n_lines": np.diff(lines.first), "n_dropped": count,
                    "most_documents": np.maximum.reduceat(holders, lines.first[:-1]), "kept": pa.array(out, pa.binary()).cast(pa.string()),
                })

    found = probe(batches, materialize(line_index(batches, shards)), shards)
    return batches.join(found, "batch", "left").mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, most_documents long, kept string")


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that an earlier one holds, and a checksum of the text without them."""
    found = without_repeated_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"), "most_documents")
