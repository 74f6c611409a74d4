"""Packing documents into training sequences by the histogram of their lengths.

1. Each text becomes token ids and an end id. Documents longer than a sequence are cut
   into whole sequences and a rest.
2. Lengths are placed longest first, each into the emptiest packs that have room. Packs of
   one fill are handled as a range of sequence numbers, so the work depends on the number
   of distinct lengths, not on that of documents.
3. Pieces of each length are numbered across all tasks, and a piece's number tells its
   sequence and offset.

Null and empty texts are a piece of one token, the end id. Rows with equal ids or texts
are packed one by one.
"""

from __future__ import annotations

import heapq
import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chromalog.llm.tasks import map_texts, read_table
from chromalog.llm.text import Memory, texts_of, words_of
from chromalog.session import materialize

LENGTH, END_ID = 4096, 2


def place(histogram: dict[int, int], most: int) -> np.ndarray:
    """Slots (length, first number, count, first sequence, offset) for all pieces.

    The pieces of a length are numbered from 0; those of a slot go to consecutive
    sequences at the same offset.
    """
    slots: list[tuple[int, int, int, int, int]] = []
    packs: list[tuple[int, int, int]] = []  # fill, first sequence, sequences
    sequences = 0
    for length in sorted(histogram, reverse=True):
        number, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= most:
                fill, first, n = heapq.heappop(packs)
            else:
                fill, first, n = 0, sequences, -(-left // (most // length))
                sequences += n
            used = min(n, left)
            slots.append((length, number, used, first, fill))
            if fill + length < most:
                heapq.heappush(packs, (fill + length, first, used))
            if used < n:
                heapq.heappush(packs, (fill, first + used, n - used))
            number, left = number + used, left - used
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


@cache
def encoder(tokenizer: str) -> tuple:
    """The tokenizer and the words it has encoded, kept for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer), Memory()


def pieces(texts: DataFrame, tokenizer: str, most: int, end_id: int) -> DataFrame:
    """Every piece: its document, start, length, checksum of its ids, and number in its batch."""
    state = {"batches": 0}

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        library, memory = encoder(tokenizer)
        texts = texts_of(batch.column("text"))
        words = words_of(texts, fold=False)  # the tokenizer drops white space, and no token crosses it
        keys, one, which = np.unique(words.hash, return_index=True, return_inverse=True)

        def encode(new: np.ndarray) -> np.ndarray:
            raw = texts.data.tobytes()
            found = library.encode_batch_fast([raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[one[new]].tolist(), words.end[one[new]].tolist(), strict=True)], add_special_tokens=False)
            out = np.empty(len(new), object)
            out[:] = [np.array(x.ids, np.uint32).tobytes() for x in found]
            return out

        known = memory.look_up(keys, encode)
        size = np.array([len(x) // 4 for x in known], np.int64)
        ids = np.frombuffer(b"".join(known), np.uint32)
        before = np.cumsum(size) - size
        count = size[which]
        total = np.concatenate([[0], np.cumsum(count)])
        stream = ids[np.repeat(before[which] - total[:-1], count) + np.arange(total[-1])]
        stream = np.insert(stream, total[words.first[1:]], end_id)
        first = total[words.first] + np.arange(len(words.first))
        own = np.diff(first)
        parts = -(-own // most)
        doc = np.repeat(np.arange(len(own)), parts)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * most
        length = np.minimum(own[doc] - start, most)
        begin = first[doc] + start
        order = np.argsort(length, kind="stable")
        rank = np.empty(len(doc), np.int64)
        rank[order] = np.arange(len(doc)) - np.searchsorted(length[order], length[order])
        state["batches"] += 1
        return pa.record_batch({
            "doc_id": batch.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
            "ids_crc32": pa.array([zlib.crc32(stream[a : a + n]) for a, n in zip(begin.tolist(), length.tolist(), strict=True)], pa.int64()),
            "doc_tokens": own[doc], "batch": np.full(len(doc), (TaskContext.get().partitionId() << 32) + state["batches"]), "rank": rank,
        })

    kind = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, batch long, rank long"
    return map_texts(texts.select(F.col("doc_id").cast("long"), "text"), work, kind)


def pack(texts: DataFrame, tokenizer: str, most: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece with its sequence and offset; only the length histogram reaches the driver."""
    rows = materialize(pieces(texts, tokenizer, most, end_id))
    counts = rows.groupBy("length", "batch").count()
    before = counts.select("length", "batch", (F.sum("count").over(Window.partitionBy("length").orderBy("batch")) - F.col("count")).alias("before"))
    slots = place({r["length"]: r["n"] for r in rows.groupBy("length").agg(F.count("*").alias("n")).collect()}, most)
    key = (slots[:, 0] << 40) + slots[:, 1]

    def assign(batches):
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            slot = slots[np.searchsorted(key, (length << 40) + number, "right") - 1] if batch.num_rows else slots[:0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 3] + number - slot[:, 1]), pa.array(slot[:, 4])], [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    numbered = rows.join(before, ["length", "batch"]).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("rank") + F.col("before")).alias("number"))
    return numbered.mapInArrow(assign, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most LENGTH tokens of word_bpe_49k.json."""
    return pack(read_table(spark, folder, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
