"""Log-probability of texts by prediction by partial matching.

A text is read as its words in lower case and an end. A word is predicted from the longest
context that knows it, and each context passes a part of its weight on to the next shorter:
1. the two words before it, 2. the word before it, 3. no words, 4. its own bytes.
Counts of the first three come from all training texts and grow with them. Batches of texts
send sorted hashes of their distinct words, pairs and triples to buckets, which add them up
and answer with the sums, so a very common word counts once a batch.

The bytes of a new word are predicted from contexts of up to ORDER bytes:
1. The training words give how often each byte follows each context. Successors seen less
   than once in NODES training bytes are pruned, which bounds the broadcast trie.
2. A byte is coded in its longest known context. A byte that is new there costs an escape,
   weighted by the number of different successors, and is looked for one byte shorter,
   where successors already ruled out are excluded. All sums that this needs belong to a
   context and its parent, so they are worked out once, and texts only look them up.

Beside it stands a word model with add-0.1 smoothing. Null and empty texts consist of the
end alone. Without training texts each byte is as likely as any other. Rows that repeat an
id or text are scored one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.repeated_bytes import cuts, pack_names, unpack_names, unpacked
from chromalog.llm.tasks import held_out, read_table
from chromalog.llm.text import Texts, Words, mix, owners, slices, texts_of, words_of
from chromalog.session import materialize

ORDER, NODES = 5, 2_000_000
#: How many readings the next shorter context weighs, after two words and after one, and
#: the share of different words that the bytes weigh.
AFTER_TWO, AFTER_ONE, NEW = 3, 2000, 0.3
#: Names in a bucket, about.
BUCKET = 2_000_000
BATCH = 8 << 20
END, END_WORD = 10, np.uint64(1)
#: Words take the lowest sixteenth of the range of names, about their share of all names.
WORDS_END = np.uint64(1 << 60)
_LOW = np.arange(256, dtype=np.uint8)
_LOW[65:91] += 32
_SLOT_BITS = 21


def _mask(n: int) -> np.uint64:
    return np.uint64((1 << 8 * n) - 1)


def grams(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte with the ORDER bytes before it, as one number, and each text's first."""
    size = words.end - words.start + 1
    count = np.diff(words.first)
    # Each text starts with ORDER end symbols, which are context only.
    shift = (owners(words.first) + 1) * ORDER + owners(words.first) if len(size) else size
    to = np.cumsum(size) - size + shift
    total = np.concatenate([[0], np.cumsum(size)])[words.first]
    heads = total + np.arange(len(total)) * (ORDER + 1)
    stream = np.full(heads[-1], END, np.uint8)
    stream[to + size - 1] = 32
    letters = size - 1
    step = np.arange(letters.sum()) - np.repeat(np.cumsum(letters) - letters, letters)
    stream[np.repeat(to, letters) + step] = _LOW[texts.data[np.repeat(words.start, letters) + step]]
    key = np.zeros(max(len(stream) - ORDER, 0), np.uint64)
    for j in range(ORDER + 1):
        key = key << np.uint64(8) | stream[j : len(stream) - ORDER + j]
    coded = np.diff(total) + 1
    first = np.concatenate([[0], np.cumsum(coded)])
    return key[np.repeat(heads[:-1] - first[:-1], coded) + np.arange(first[-1])], first


def _sum_equal(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, n = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, n = key[order], n[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.empty(0, np.int64)
    return key[first], np.add.reduceat(n, first) if len(key) else n


def batches_of(documents: DataFrame, training: Column) -> DataFrame:
    """Texts in numbered batches, compressed, so that every step sees the same batches.

    A batch has BATCH bytes of texts or more: the larger it is, the fewer names are shuffled.
    """

    def packed(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        texts = texts_of(rows.column("text").cast(pa.large_string()))
        return pa.record_batch({
            "batch": [(TaskContext.get().partitionId() << 32) + number], "ids": pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "learn": pa.array([rows.column("learn").to_pylist()], pa.list_(pa.bool_())), "at": pa.array([texts.at.tolist()], pa.list_(pa.int64())),
            "text": pa.array([zstandard.compress(texts.data.tobytes(), 3)], pa.binary()),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            at = texts_of(batch.column("text")).at
            for i, j in slices(at):
                held.append(batch.slice(i, j - i))
                size += at[j] - at[i]
                if size >= BATCH:
                    yield packed(held, number)
                    held, size, number = [], 0, number + 1
        if held:
            yield packed(held, number)

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("learn"))
    return rows.mapInArrow(run, "batch long, ids array<long>, learn array<boolean>, at array<long>, text binary")


def each_row(work: Callable[[dict], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``work`` to one row after another; what it used is free before the next row is unpacked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield work(batch.slice(i, 1).to_pylist()[0])

    return run


def names_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names of every token alone, with the one before, and with the two before; each text's first token.

    Words have names below WORDS_END, the others above, in fewer bits to take less room.
    """
    word = np.insert(words.hash >> np.uint64(4) | np.uint64(2), words.first[1:], END_WORD)
    first = words.first + np.arange(len(words.first))
    before = np.append(END_WORD, word[:-1])
    pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + word)
    # The token before a text's first is the end of another text, so no pair of it matters.
    last = np.append(END_WORD, pair[:-1])
    last[first[:-1]] = END_WORD
    triple = mix(last * np.uint64(0xD1B54A32D192ED03) + word)
    several = np.stack([pair, triple]) & ~np.uint64(0xFFFF)
    several[several < WORDS_END] |= WORDS_END
    return np.vstack([word, several]), first


def pack_counts(n: np.ndarray) -> bytes:
    """Counts byte by byte: the high bytes are mostly zero and compress."""
    return zstandard.compress(n.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_counts(raw: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def corpus_counts(texts: DataFrame, buckets: int) -> DataFrame:
    """(batch, bucket, counts): how often all training texts hold each of a batch's names, in order.

    ``kinds`` and ``tokens`` add up to the different and all training tokens.
    """

    def count(row: dict) -> pa.RecordBatch:
        every, first = names_of(words_of(unpacked(row)))
        learn = np.repeat(np.array(row["learn"], bool), np.diff(first))
        names, which = np.unique(every, return_inverse=True)
        n = np.bincount(which.reshape(every.shape)[:, learn].ravel(), minlength=len(names))
        at = cuts(names, buckets)
        full = np.flatnonzero(np.diff(at))
        return pa.record_batch({
            "batch": np.full(len(full), row["batch"]), "bucket": full.astype(np.int32),
            "names": pa.array([pack_names(names[at[k] : at[k + 1]]) for k in full], pa.binary()),
            "counts": pa.array([pack_counts(n[at[k] : at[k + 1]]) for k in full], pa.binary()),
        })

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        names = [unpack_names(x) for x in rows["names"]]
        key, n = _sum_equal(names, [unpack_counts(x) for x in rows["counts"]])
        word = key < WORDS_END
        once = np.arange(len(rows)) == 0
        return pd.DataFrame({
            "batch": rows["batch"], "bucket": rows["bucket"], "counts": [pack_counts(n[np.searchsorted(key, x)]) for x in names],
            "kinds": once * np.count_nonzero(n[word]), "tokens": once * n[word].sum(),
        })

    named = texts.mapInArrow(each_row(count), "batch long, bucket int, names binary, counts binary")
    return named.groupBy("bucket").applyInPandas(add, "batch long, bucket int, counts binary, kinds long, tokens long")


def each_alone(words: Words, some: np.ndarray) -> Words:
    """The chosen words as texts of one word."""
    return Words(words.start[some], words.end[some], np.arange(len(some) + 1), words.hash[some])


def spellings(texts: DataFrame) -> DataFrame:
    """(key, n): how often the words of all training texts hold each gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list] = [], []
        rows = lambda: pa.record_batch({"key": held[0][0].view(np.int64), "n": held[1][0]})
        for batch in batches:
            for row in batch.to_pylist():
                part = unpacked(row)
                words = words_of(part)
                own = np.flatnonzero(np.repeat(np.array(row["learn"], bool), np.diff(words.first)))
                _, one, times = np.unique(words.hash[own], return_index=True, return_counts=True)
                keys, first = grams(part, each_alone(words, own[one]))
                key, n = _sum_equal([*held[0], keys], [*held[1], np.repeat(times, np.diff(first))])
                held = [key], [n]
                if len(key) > 3_000_000:
                    yield rows()
                    held = [], []
        if held[0]:
            yield rows()

    return texts.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Trie:
    """Log-probabilities of bytes after their contexts, from the kept grams of each order."""

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray]]):
        self.keys, self.count, self.own, self.context, self.parent = [], [], [], [], []
        self.escape, self.below, self.skip = [], [], []
        log = lambda x: np.log10(np.maximum(x, 1e-300))
        before = None
        for k, (keys, n) in enumerate(orders):
            first = np.flatnonzero(np.append(True, (keys[1:] ^ keys[:-1]) >> np.uint64(8) > 0)) if len(keys) else np.empty(0, np.int64)
            total = np.add.reduceat(n, first).astype(float) if len(keys) else np.empty(0)
            kinds = np.diff(np.append(first, len(keys)))
            context = keys[first] >> np.uint64(8)
            self.keys.append(keys)
            self.count.append(log(n.astype(float)))
            self.context.append(context)
            self.own.append(log(n.astype(float)) - np.repeat(log(total + kinds), kinds))
            self.escape.append(log(kinds / np.maximum(total + kinds, 1)))
            if k and len(keys):
                up_keys, up_n, up_context, up_total, up_kinds = before
                parent = np.searchsorted(up_context, context & _mask(k - 1))
                there = up_n[np.searchsorted(up_keys, keys & _mask(k))]
                left, new = up_total[parent] - np.add.reduceat(there, first), up_kinds[parent] - kinds
                self.parent.append(parent)
                self.below.append(log(left + new))
                self.skip.append(np.where(new > 0, log(new / np.maximum(left + new, 1)), 0.0))
            else:
                self.parent.append(np.zeros(len(first), np.int64))
                self.below.append(np.zeros(len(first)))
                self.skip.append(np.zeros(len(first)))
            before = keys, n, context, total, kinds
        self.rest = -np.log10(max(256 - len(self.keys[0]), 1))
        # A table that finds most grams of the highest order at once.
        top = orders[-1][0]
        self.slot = np.zeros(1 << _SLOT_BITS, np.int32)
        order = np.argsort(orders[-1][1], kind="stable")
        self.slot[self._slots(top[order])] = order

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _SLOT_BITS)

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(table):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return at, table[at] == keys

    def score(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each gram's last byte after the others."""
        out = np.zeros(len(keys))
        todo = np.arange(len(keys))
        if len(self.keys[-1]):
            at = self.slot[self._slots(keys)]
            hit = self.keys[-1][at] == keys
            out[hit] = self.own[-1][at[hit]]
            todo = np.flatnonzero(~hit)
        child = np.full(len(todo), -1)
        for k in range(len(self.keys) - 1, -1, -1):
            own = keys[todo] & _mask(k + 1)
            at, hit = self._find(self.keys[k], own)
            escaped = child >= 0
            fresh, later = hit & ~escaped, hit & escaped
            out[todo[fresh]] += self.own[k][at[fresh]]
            if later.any():
                out[todo[later]] += self.count[k][at[later]] - self.below[k + 1][child[later]]
            todo, child, own, escaped = todo[~hit], child[~hit], own[~hit], escaped[~hit]
            if escaped.any():
                out[todo[escaped]] += self.skip[k + 1][child[escaped]]
                child[escaped] = self.parent[k + 1][child[escaped]]
            at, known = self._find(self.context[k], own >> np.uint64(8))
            known &= ~escaped
            out[todo[known]] += self.escape[k][at[known]]
            child[known] = at[known]
        out[todo] += self.rest
        return out


def learn(grams_seen: DataFrame) -> Trie:
    """The pruned trie from (key, n) of the highest order; only kept nodes reach the driver."""
    total = grams_seen.agg(F.sum("n")).first()[0] or 0
    orders, rows = [], grams_seen
    for k in range(ORDER, -1, -1):
        if k < ORDER:
            rows = rows.groupBy(F.col("key").bitwiseAND(int(_mask(k + 1))).alias("key")).agg(F.sum("n").alias("n"))
        kept = rows.where(F.col("n") * NODES >= total).toPandas()
        key = kept["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(key)
        orders.append((key[order], kept["n"].to_numpy(np.int64)[order]))
    return Trie(orders[::-1])


def counts_of(words: Words, found: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """Corpus counts of every token alone, with the one before, and with the two before; each text's first token."""
    every, first = names_of(words)
    names, which = np.unique(every, return_inverse=True)
    sums = np.concatenate([unpack_counts(x["counts"]) for x in found]) if found else np.zeros(len(names), np.int64)
    return sums[which.reshape(every.shape)], first


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    The rows for which ``training`` holds are learned from.
    """
    texts = materialize(batches_of(documents, training))
    trie = documents.sparkSession.sparkContext.broadcast(learn(materialize(spellings(texts))))
    size = texts.agg(F.sum(F.element_at("at", -1))).first()[0] or 0
    buckets = max(1, int(size * 0.35 / BUCKET))
    counts = materialize(corpus_counts(texts, buckets))
    kinds, tokens = (x or 0 for x in counts.agg(F.sum("kinds"), F.sum("tokens")).first())
    new = max(NEW * kinds, 1.0)

    def score(row: dict) -> pa.RecordBatch:
        part = unpacked(row)
        words = words_of(part)
        (one, two, three), first = counts_of(words, row["found"])
        # A context was read as often as the words in it; texts start after an end.
        ends = int(one[-1]) if len(one) else 0
        after_one, after_two = np.append(ends, one[:-1]), np.append(ends, two[:-1])
        after_two[first[:-1]] = ends
        _, some, same = np.unique(words.hash, return_index=True, return_inverse=True)
        keys, heads = grams(part, each_alone(words, some))
        spelled = np.add.reduceat(trie.value.score(keys), heads[:-1])[same] if len(some) else np.empty(0)
        end = trie.value.score(np.array([int.from_bytes(bytes([END] * (ORDER + 1)))], np.uint64))[0]
        spelled = np.insert(spelled, words.first[1:], end)
        passed = [new / (tokens + new), AFTER_ONE / (after_one + AFTER_ONE), AFTER_TWO / (after_two + AFTER_TWO)]
        likely = one / (tokens + new) + passed[0] * 10**spelled
        likely = two / (after_one + AFTER_ONE) + passed[1] * likely
        likely = three / (after_two + AFTER_TWO) + passed[2] * likely
        # A long new word can be less likely than any float, so its logarithms are added instead.
        logs = np.where(one > 0, np.log10(np.where(one > 0, likely, 1)), spelled + sum(map(np.log10, passed)))
        add = lambda x: np.add.reduceat(x, first[:-1])
        return pa.record_batch({
            "doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": np.diff(first), "n_known": add((one > 0).astype(np.int64)), "train_tokens": np.full(len(first) - 1, tokens),
            "base_score": add(np.log10((one + 0.1) / (tokens + 0.1 * (kinds + 1)))), "score": add(logs),
        })

    found = counts.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("found"))
    return texts.join(found, "batch", "left").mapInArrow(each_row(score), "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, learned from those outside the held-out tenth."""
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out("doc_id", 10, 0))
    return scored.select("doc_id", held_out("doc_id", 10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
