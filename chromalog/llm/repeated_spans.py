"""Removal of passages that repeat, by sliding spans of consecutive sentences.

1. A sentence ends at a full stop, question or exclamation mark before white space, or at
   a line break. One of more than PIECE_WORDS words counts as several.
2. Runs begin at sentences, and also inside those of more than CUT_WORDS words: at each word
   whose hash is the lowest of CUT_WORDS neighbours. Runs of equal passages thus begin at
   equal words, wherever in a sentence the passages do.
3. RUN_WORDS words from every such word on are hashed, and from every sentence on, and up to
   every sentence, the shortest run of SENTENCES sentences and SPAN_WORDS words. Every
   repeated passage of CUT_WORDS + RUN_WORDS words holds such a run. One of whole sentences
   is covered up to both its ends, others up to a few words from them.
4. Runs are joined on their hash over all documents. The occurrence in the smallest doc_id
   stays (the first one there); words under any other are removed.

Words stand between white space. In scripts without spaces a line is thus one word, and
only repeated passages of 15 lines or more are found.

Case and white space don't matter. Null and empty texts have no runs and stay as they are.
Rows that repeat a doc_id and text count as one occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import map_texts, read_table
from chromalog.llm.text import Texts, Words, owners, span_hashes, texts_of, words_of
from chromalog.session import materialize

SENTENCES, SPAN_WORDS, PIECE_WORDS = 3, 15, 16
CUT_WORDS = 10
#: As many words as the shortest sentence that counts as SENTENCES.
RUN_WORDS = (SENTENCES - 1) * PIECE_WORDS + 1


def sentences(texts: Texts, words: Words) -> np.ndarray:
    """First word of each sentence."""
    n = len(words.start)
    ends = np.zeros(n, bool)
    ends[words.first[1:][np.diff(words.first) > 0] - 1] = True
    ends |= np.isin(texts.data[words.end - 1], np.frombuffer(b".?!", np.uint8))
    lines = np.cumsum(texts.data == 10)
    ends[:-1] |= lines[words.start[1:]] != lines[words.end[:-1] - 1]
    return np.flatnonzero(np.append(True, ends[:-1]))


def places(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The given starts and, where ``width`` values hold none, the lowest of them."""
    if len(hashes) < width:
        return starts
    order = hashes.copy()
    order[starts] = 0
    near = np.lib.stride_tricks.sliding_window_view(order, width)
    return np.union1d(starts, np.arange(len(near)) + near.argmin(axis=1))


def runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first byte, end byte and hash of every run to compare."""
    words = words_of(texts)
    n = len(words.start)
    if not n:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    starts = sentences(texts, words)
    stops = np.append(starts[1:], n)
    begin = places(words.hash, starts, CUT_WORDS)
    # Whole sentences from each one on, and up to each one; n + 1 and -1 where there are too few.
    count = np.append(0, np.cumsum(-(-(stops - starts) // PIECE_WORDS)))
    last = np.maximum(np.searchsorted(count[1:], count[:-1] + SENTENCES), np.searchsorted(stops, starts + SPAN_WORDS))
    first = np.minimum(np.searchsorted(count[:-1], count[1:] - SENTENCES, "right"), np.searchsorted(starts, stops - SPAN_WORDS, "right")) - 1
    last, first = np.append(stops, n + 1)[last], np.append(starts, -1)[first]
    short = last < starts + RUN_WORDS
    i = np.concatenate([begin, starts[short], np.maximum(stops - RUN_WORDS, first)])
    j = np.concatenate([begin + RUN_WORDS, last[short], stops])
    there = (i >= 0) & (j <= n)
    code = np.unique(i[there] * (n + 1) + j[there])
    i, j = code // (n + 1), code % (n + 1)
    doc = owners(words.first)
    one = doc[i] == doc[j - 1]
    i, j = i[one], j[one]
    owner = doc[i]
    return owner, words.start[i] - texts.at[owner], words.end[j - 1] - texts.at[owner], span_hashes(words.hash, i, j, None)


def settled(rows: DataFrame) -> DataFrame:
    """``rows`` from the shared checkpoint folder. Their shuffle files, larger than the texts, go at once."""
    conf, key = rows.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(key)
    conf.set(key, "true")
    try:
        return materialize(rows.select("*"))
    finally:
        conf.set(key, before)


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """(row, ranges): bytes of each row's text under a run that also occurs earlier.

    ``row`` is the hash of doc_id and text. Only runs that occur twice are joined with
    their first place, and adaptive execution splits the join where one run is very common.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc, start, end, hashes = runs(texts_of(batch.column("text")))
        take = lambda name: batch.column(name).take(pa.array(doc))
        return pa.record_batch({"run": hashes.view(np.int64), "doc_id": take("doc_id"), "row": take("row"), "start": start.astype(np.int32), "end": end.astype(np.int32)})

    found = map_texts(documents.select("doc_id", "row", "text"), work, "run long, doc_id long, row long, start int, end int")
    place = F.struct("doc_id", "row", "start")
    first = found.groupBy("run").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("run", "first")
    later = found.join(settled(first), "run").where(place != F.col("first"))
    return later.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def without_repeats(documents: DataFrame, removed: str = "removed_bytes") -> DataFrame:
    """All rows and columns, the text without its repeated passages, and how many bytes went."""
    names, own = documents.columns, [f"own_{i}" for i in range(len(documents.columns))]
    doc_id, text = (own[names.index(c)] for c in ("doc_id", "text"))
    # Own names for the caller's columns, so that none can clash with "row" and "ranges".
    rows = documents.toDF(*own).withColumn("row", F.xxhash64(F.col(doc_id).cast("long"), text))
    ranges = repeated_ranges(rows.select(F.col(doc_id).cast("long").alias("doc_id"), "row", F.col(text).alias("text")))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts, n = batch.column(text).to_pylist(), np.zeros(batch.num_rows, np.int64)
        for i, spans in enumerate(batch.column("ranges")):
            if not spans.is_valid:
                continue
            raw, kept, at = texts[i].encode(), [], 0
            for a, b in sorted((x["start"], x["end"]) for x in spans.as_py()):
                kept.append(raw[at : max(at, a)])
                n[i] += max(0, b - max(at, a))
                at = max(at, b)
            texts[i] = b"".join([*kept, raw[at:]]).decode()
        columns = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in own]
        return pa.RecordBatch.from_arrays([*columns, pa.array(n)], [*names, removed])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_texts(rows.join(settled(ranges), "row", "left").select(*own, "ranges"), cut, f"{fields}, `{removed}` long", text=text)


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one holds, and the bytes removed."""
    return without_repeats(read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text"))
