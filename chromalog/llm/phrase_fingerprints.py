"""Fingerprints of texts from their Lempel-Ziv phrases.

A text is parsed from left to right, word by word; each phrase is the shortest run of words
not yet in the dictionary, and joins it. Texts that compress well together share phrases, so
the overlap of their phrase sets tells how alike they are. A fingerprint holds the SIZE
smallest phrase hashes; two fingerprints estimate the overlap (0 to 1).

Words of more than PIECE bytes count as several, so scripts without spaces have phrases too.
White space doesn't matter. Texts without words have an empty fingerprint, which is like
another empty one (1) and unlike all else (0).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chromalog.llm.tasks import read_table
from chromalog.llm.text import mix, slices, span_hashes, texts_of, words_of

SIZE, PIECE = 128, 16
#: Documents that are sorted and compared together, about.
GROUP = 2000


def phrases(symbols: list[int]) -> dict[int, int]:
    """Name and end of each phrase; a name depends on the phrase's symbols alone."""
    seen: dict[int, int] = {}
    name = 0
    for i, x in enumerate(symbols, 1):
        name = (name * 0x9E3779B97F4A7C15 + x) & 0xFFFFFFFFFFFFFFFF
        if name not in seen:
            seen[name] = i
            name = 0
    return seen


def signatures(texts: list[str]) -> list[np.ndarray]:
    """The smallest phrase hashes of each text, in order."""
    part = texts_of(pa.array(texts, pa.large_string()))
    words = words_of(part, fold=False)
    pieces = -(-(words.end - words.start) // PIECE)
    at = np.concatenate([[0], np.cumsum(pieces)])
    start = np.repeat(words.start, pieces) + (np.arange(at[-1]) - np.repeat(at[:-1], pieces)) * PIECE
    hashes = span_hashes(part.data, start, np.minimum(start + PIECE, np.repeat(words.end, pieces)))
    first = at[words.first]
    names = [np.fromiter(phrases(hashes[a:b].tolist()), np.uint64) for a, b in zip(first[:-1], first[1:], strict=True)]
    return [np.unique(mix(x) >> np.uint64(32))[:SIZE].astype(np.uint32) for x in names]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common."""
    both = np.union1d(a, b)[:SIZE]
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both).sum() / len(both)) if len(both) else 1.0


def fingerprint(values: np.ndarray) -> str:
    return base64.b64encode(values.tobytes()).decode()


def with_next(documents: DataFrame) -> DataFrame:
    """Rows in descending doc_id, in groups; each group ends with the row that follows it.

    Group borders come from quantiles of the ids, so only one row of each group is known to
    the driver's plan, and each text is shuffled once. Ties are ordered by text.
    """
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    n = max(1, rows.count() // GROUP)
    cuts = rows.agg(F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 10 * n)).first()[0] or []
    borders = F.array(*[F.lit(c) for c in sorted(set(cuts), reverse=True)]) if cuts else F.array().cast("array<long>")
    group = F.when(F.col("doc_id").isNull(), F.lit(len(cuts) + 1)).otherwise(F.size(F.filter(borders, lambda c: c > F.col("doc_id"))))
    rows = rows.withColumn("group", group)
    heads = rows.groupBy("group").agg(F.max(F.struct("doc_id", "tie")).alias("head"))
    order = Window.orderBy("group")  # one row a group
    heads = heads.select(F.col("head.doc_id").alias("id"), F.col("head.tie").alias("same"), F.coalesce(F.lag("group").over(order), F.max("group").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("follows"))
    extra = rows.join(F.broadcast(heads), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("tie") == F.col("same"))).select("doc_id", "text", "tie", F.col("follows").alias("group"), F.lit(True).alias("after"))
    both = rows.withColumn("after", F.lit(False)).unionByName(extra)
    return both.repartition("group").sortWithinPartitions("group", "after", F.desc("doc_id"), F.desc("tie"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited form, and their likeness.

    The edited form has its last third replaced by as much of the start of the next text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # the row before, which waits for its next
        for batch in batches:
            for i, j in slices(texts_of(batch.column("text")).at):
                part = batch.slice(i, j - i)
                rows = held + [(doc, text or "", after) for doc, text, after in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "after")), strict=True)]
                held = rows[-1:]
                if len(rows) > 1:
                    yield pa.RecordBatch.from_pylist(compared(rows), FIELDS)

    def compared(rows: list[tuple[int, str, bool]]) -> list[dict]:
        edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for (_, a, _), (_, b, _) in zip(rows, rows[1:])]
        marks, changed = signatures([text for _, text, _ in rows]), signatures(edited)
        return [
            {
                "doc_id": doc, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited[i].encode()).hexdigest(), "fingerprint": fingerprint(marks[i]),
                "edited_fingerprint": fingerprint(changed[i]), "near_edited": likeness(marks[i], changed[i]), "near_next": likeness(marks[i], marks[i + 1]),
            }
            for i, (doc, text, after) in enumerate(rows[:-1]) if not after  # the last row of a group is the next group's
        ]

    return with_next(documents).select("doc_id", "text", "after").mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


FIELDS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def phrase_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, against an edited form and the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
