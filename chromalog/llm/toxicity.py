"""Toxic passages by maximum-scoring segments of token log-odds.

1. The log-odds of each word and word stem between toxic and clean labelled documents,
   with a Dirichlet prior spread like the tokens of both, shrunk by their standard error.
   A word scores as the most telling of itself and its stems, so unseen forms count too.
2. A linear scan of each text finds every maximal segment whose scores add up to more
   than any part of it: a passage where toxic words lie close together.
3. The best segment of a clean text of n words follows an extreme-value law, so a
   segment's evidence is lambda * score - ln(K * n). The evidence of a text's
   significant segments is pooled and mapped to a probability.

Texts that are null, empty or free of toxic words have no segment and get the rate
learned for such texts. Without labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import held_out, labelled_sample, map_texts, read_table
from chromalog.llm.text import FOLDED, Texts, Words, mix, owners, shingles, span_hashes, texts_of, words_of

#: Labelled documents to learn from, and words that the model keeps, at most.
TRAINING_DOCUMENTS, VOCABULARY = 30_000, 50_000
#: Weight of the prior, as a share of all tokens seen.
PRIOR = 0.05
SPREADS = 3.0
DRIFT = 0.25
#: Bytes that make a stem.
STEMS = (4, 5)


def tokens(texts: Texts, words: Words) -> np.ndarray:
    """Hashes of each word and its stems, one row for each kind."""
    return np.stack([words.hash, *(span_hashes(texts.data, words.start, np.minimum(words.end, words.start + n), FOLDED) for n in STEMS)])


@dataclass(frozen=True)
class SegmentModel:
    """words: sorted hashes; scores: theirs; other words score -DRIFT."""

    words: np.ndarray
    scores: np.ndarray
    rate: float = 1.0
    size: float = 1.0
    slope: float = 0.0
    offset: float = -40.0


def segments(positions: np.ndarray, scores: np.ndarray, n: int) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score) of n words.

    ``positions`` and ``scores`` are those of the words that score above zero; every other
    word scores -DRIFT. One pass; each segment is merged at most once.
    """
    found: list[list[float]] = []  # left sum, right sum, first word, end
    total, before = 0.0, 0
    for at, score in zip(positions.tolist(), scores.tolist(), strict=True):
        total -= DRIFT * (at - before)
        now = [total, total + score, at, at + 1]
        total, before = now[1], at + 1
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= now[0]:
                j -= 1
            if j < 0 or found[j][1] >= now[1]:
                found.append(now)
                break
            now = [found[j][0], now[1], found[j][2], now[3]]
            del found[j:]
    return [(int(a), int(b), high - low) for low, high, a, b in found]


def without_copies(sample: DataFrame) -> DataFrame:
    """Drop most near copies: words found only in one text and its copies say nothing.

    Two texts count as copies if any of three minimum hashes of their five-word runs agree.
    """

    def sign(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, first = shingles(words_of(texts_of(batch.column("text"))), 5)
        full = np.flatnonzero(np.diff(first))
        lows = [np.minimum.reduceat(mix(runs + np.uint64(k)), first[full]).view(np.int64) if len(full) else [] for k in range(3)]
        return pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(full)), **{f"low{k}": low for k, low in enumerate(lows)}})

    signs = map_texts(sample, sign, "doc_id long, low0 long, low1 long, low2 long")
    for k in range(3):
        signs = signs.groupBy(f"low{k}").agg(F.min(F.struct("doc_id", "low0", "low1", "low2")).alias("x")).select("x.*")
    return sample.join(F.broadcast(signs.select("doc_id")), "doc_id", "left_semi")


def word_counts(sample: DataFrame) -> DataFrame:
    """Documents of either label that hold each word or stem: (word, toxic, clean)."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        label = batch.column("label").to_numpy()
        token, doc = tokens(texts, words).ravel(), np.tile(owners(words.first), 1 + len(STEMS))
        order = np.lexsort((doc, token))
        token, doc = token[order], doc[order]
        new = np.ones(len(token), bool)
        new[1:] = (token[1:] != token[:-1]) | (doc[1:] != doc[:-1])
        word, which = np.unique(token[new], return_inverse=True)
        toxic = np.bincount(which, label[doc[new]], len(word)).astype(np.int64)
        return pa.record_batch({"word": word.view(np.int64), "toxic": toxic, "clean": np.bincount(which, minlength=len(word)) - toxic})

    return map_texts(sample, count, "word long, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def evidence(texts: Texts, model: SegmentModel) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """Pooled evidence of each text and its significant segments, as (first byte, end, evidence)."""
    words = words_of(texts)
    n = np.diff(words.first)
    total, found = np.zeros(len(n)), [[] for _ in n]
    if not len(model.words) or not len(words.hash):
        return total, found
    token = tokens(texts, words)
    at = np.minimum(np.searchsorted(model.words, token), len(model.words) - 1)
    score = np.where(model.words[at] == token, model.scores[at], 0.0).max(axis=0)
    hits = np.flatnonzero(score > 0)
    cut = np.searchsorted(hits, words.first)
    for doc in np.flatnonzero(np.diff(cut)):
        own = hits[cut[doc] : cut[doc + 1]]
        first = words.first[doc]
        for a, b, s in segments(own - first, score[own], int(n[doc])):
            if (e := model.rate * s - np.log(model.size * n[doc])) > 0:
                total[doc] += e
                found[doc].append((int(words.start[first + a] - texts.at[doc]), int(words.end[first + b - 1] - texts.at[doc]), float(e)))
    return total, found


def fit(sample: DataFrame) -> SegmentModel:
    """Learn word scores, the extreme-value law of clean texts and the final mapping.

    Only the VOCABULARY most telling words and one number per sampled document reach the
    driver.
    """
    counts = word_counts(without_copies(sample)).where("toxic + clean >= 3")
    sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic, clean = float(sums[0] or 0), float(sums[1] or 0)
    if not toxic or not clean:
        return SegmentModel(np.empty(0, np.uint64), np.empty(0))
    prior = PRIOR * (F.col("toxic") + F.col("clean"))
    odds = lambda seen, all_: F.log((F.col(seen) + prior) / (F.lit(all_ + PRIOR * (toxic + clean)) - F.col(seen) - prior))
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    found = (
        counts.select("word", (odds("toxic", toxic) - odds("clean", clean) - SPREADS * error - DRIFT).alias("score"))
        .where("score > 0").orderBy(F.desc("score"), "word").limit(VOCABULARY).toPandas()
    )
    words = found["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    raw = SegmentModel(words[order], found["score"].to_numpy(float)[order])

    def best(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = texts_of(batch.column("text"))
        words = words_of(texts)
        top = [max((e for *_, e in x), default=0.0) for x in evidence(texts, SegmentModel(raw.words, raw.scores, 1.0, 1e-9))[1]]
        n = np.maximum(np.diff(words.first), 1)
        return pa.record_batch({"label": batch.column("label"), "n": n.astype(np.int64), "best": np.where(np.array(top) > 0, np.array(top) + np.log(1e-9 * n), 0.0)})

    seen = map_texts(sample, best, "label int, n long, best double").toPandas()
    # Clean texts: P(best > s) = 1 - exp(-K n e^(-rate s)), so K = -ln(share without) e^(rate s) / n.
    quiet = seen[seen["label"] == 0]
    rate = 1.0
    above = quiet["best"] > 0
    size = max(float(np.mean(np.where(above, np.exp(np.minimum(rate * quiet["best"], 50)), 0) / quiet["n"])), 1e-6) if len(quiet) else 1e-6
    size = min(size, 1e-3)
    model = SegmentModel(raw.words, raw.scores, rate, size)

    def pooled(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"label": batch.column("label"), "x": evidence(texts_of(batch.column("text")), model)[0]})

    seen = map_texts(sample, pooled, "label int, x double").toPandas()
    x, y = np.log1p(seen["x"].to_numpy(float)), seen["label"].to_numpy(float)
    a, b = 0.0, float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
    for _ in range(50):  # Newton steps of a ridge-damped logistic fit
        p = 1 / (1 + np.exp(-(a * x + b)))
        w = p * (1 - p)
        step = np.linalg.solve([[w @ (x * x) + 1.0, w @ x], [w @ x, w.sum() + 1e-3]], [(y - p) @ x - a, (y - p).sum()])
        a, b = a + step[0], b + step[1]
        if abs(step).max() < 1e-9:
            break
    return SegmentModel(raw.words, raw.scores, rate, size, float(a), float(b))


def score_toxicity(documents: DataFrame, model: SegmentModel) -> DataFrame:
    """doc_id, score (0 to 1) and the toxic passages of each text, as UTF-8 byte ranges."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, found = evidence(texts_of(batch.column("text")), model)
        score = 1 / (1 + np.exp(-(model.slope * np.log1p(x) + model.offset)))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "score": score, "passages": pa.array([[{"start": a, "end": b, "evidence": e} for a, b, e in f] for f in found], kind)})

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, score double, passages array<struct<start:bigint,end:bigint,evidence:double>>")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out quarter."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit(labelled_sample(documents, labels, "toxic", 4, 2, TRAINING_DOCUMENTS))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages"
    )
