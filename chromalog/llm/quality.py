"""Text quality by an additive model of single features and pairs of features.

Each text is reduced to shares and averages of its characters, words and lines. Boosting
visits the features in turn; each visit fits a tree of up to four leaves to what the
model still gets wrong and adds it to that feature's lookup table. The pairs that explain
most of the rest get tables of their own. Scoring only adds table entries.

Null and empty texts have all features zero and get a score like any other. Without
labelled rows every score is 0.5; with one label only it is near that label.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chromalog.llm.tasks import held_out, labelled_sample, map_texts, read_table
from chromalog.llm.text import Texts, owners, texts_of, words_of

#: Labelled documents to learn from, at most: they are fitted on the driver.
TRAINING_DOCUMENTS = 20_000
BINS, PAIR_BINS, PAIRS = 32, 8, 8
ROUNDS, PAIR_ROUNDS, RATE, DAMPING = 150, 60, 0.1, 5.0

_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (32,), "line": (10,), "stop": b".?!",
    "comma": b",;:", "bar": b"|", "shout": b"!", "mark": b"#$%&*@^~_=+<>\\/{}[]", "beyond_ascii": range(128, 256),
}
FEATURES = [f"{name}_share" for name in _CLASSES] + ["log_words", "word_length", "words_a_line", "words_a_stop", "distinct_words", "top_word"]


def features(texts: Texts) -> np.ndarray:
    """One row of FEATURES for each text."""
    n = len(texts.at) - 1
    length = np.maximum(np.diff(texts.at), 1)
    code = np.full(256, len(_CLASSES), np.int64)
    for k, members in reversed(list(enumerate(_CLASSES.values()))):
        code[list(members)] = k
    width = len(_CLASSES) + 1
    kinds = np.zeros((n, width))
    for i in range(n):  # a text at a time keeps the counting in cache
        kinds[i] = np.bincount(code[texts.data[texts.at[i] : texts.at[i + 1]]], minlength=width)[:width]
    names = list(_CLASSES)
    kinds[:, names.index("stop")] += kinds[:, names.index("shout")]
    exclaimed = np.add.reduceat(np.append(texts.data == 33, False), texts.at[:-1]) * (np.diff(texts.at) > 0) if n else np.zeros(0)
    kinds[:, names.index("shout")] = exclaimed
    words = words_of(texts)
    count = np.diff(words.first)
    who = owners(words.first)
    order = np.lexsort((words.hash, who))
    new = np.ones(len(order), bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (who[order][1:] != who[order][:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(order)))
    top = np.zeros(n)
    np.maximum.at(top, who[order][new], runs)
    some = np.maximum(count, 1)
    letters = np.bincount(who, words.end - words.start, n) if len(who) else np.zeros(n)
    return np.column_stack([
        kinds[:, : len(names)] / length[:, None], np.log1p(count), letters / some, count / (kinds[:, names.index("line")] + 1),
        count / (kinds[:, names.index("stop")] + 1), np.bincount(who[order][new], minlength=n) / some, top / some,
    ])


@dataclass
class AdditiveModel:
    """cuts: bin edges of each feature; tables: one per feature; pairs: (i, j) -> table of coarse bins."""

    base: float
    cuts: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.cuts[k], x[:, k], "right")]
        small = [np.searchsorted(c, x[:, k], "right") for k, c in enumerate(self.coarse)]
        for (i, j), table in self.pairs.items():
            total += table[small[i], small[j]]
        return 1 / (1 + np.exp(-total))


def _leaf(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g / (h + DAMPING)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Step of each bin by a tree over ordered bins with gradient sums g and weights h."""
    out = np.full(len(g), _leaf(g.sum(), h.sum()))
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g * _leaf(left_g, left_h) + (g.sum() - left_g) * _leaf(g.sum() - left_g, h.sum() - left_h)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g.sum() * _leaf(g.sum(), h.sum()) + 1e-9:
            out[:cut], out[cut:] = _tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)
    return out


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """Step of each cell by the best cross of one cut on either axis, and its gain."""
    sums = [np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h)]
    best, at = -1.0, (1, 1)
    quarter = lambda s, i, j: (s[i, j], s[-1, j] - s[i, j], s[i, -1] - s[i, j], s[-1, -1] - s[-1, j] - s[i, -1] + s[i, j])
    for i in range(1, g.shape[0]):
        for j in range(1, g.shape[1]):
            gain = sum(a * _leaf(a, b) for a, b in zip(quarter(sums[0], i, j), quarter(sums[1], i, j), strict=True))
            if gain > best:
                best, at = gain, (i, j)
    out, (i, j) = np.zeros(g.shape), at
    steps = [_leaf(a, b) for a, b in zip(quarter(sums[0], i, j), quarter(sums[1], i, j), strict=True)]
    out[:i, :j], out[i:, :j], out[:i, j:], out[i:, j:] = steps
    return out, best


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the single tables in turn, then those of the most telling pairs."""
    if not len(y):
        return AdditiveModel(0.0)
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = lambda n: [np.unique(np.quantile(x[:, k], np.linspace(0, 1, n + 1)[1:-1])) for k in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges(BINS), edges(PAIR_BINS))
    model.tables = [np.zeros(len(c) + 1) for c in model.cuts]
    at = [np.searchsorted(c, x[:, k], "right") for k, c in enumerate(model.cuts)]
    total = np.full(len(y), model.base)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, h = slope()
            step = RATE * _tree(np.bincount(at[k], g, len(table)), np.bincount(at[k], h, len(table)))
            table += step
            total += step[at[k]]
    small = [np.searchsorted(c, x[:, k], "right") for k, c in enumerate(model.coarse)]
    sizes = [len(c) + 1 for c in model.coarse]

    def cell(i: int, j: int, v: np.ndarray) -> np.ndarray:
        return np.bincount(small[i] * sizes[j] + small[j], v, sizes[i] * sizes[j]).reshape(sizes[i], sizes[j])

    g, h = slope()
    usable = [k for k, s in enumerate(sizes) if s > 1]
    ranked = sorted(combinations(usable, 2), key=lambda p: -_cross(cell(*p, g), cell(*p, h))[1])
    model.pairs = {p: np.zeros((sizes[p[0]], sizes[p[1]])) for p in ranked[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (i, j), table in model.pairs.items():
            g, h = slope()
            step = RATE * _cross(cell(i, j, g), cell(i, j, h))[0]
            table += step
            total += step[small[i], small[j]]
    return model


def learn(documents: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on the features of up to TRAINING_DOCUMENTS labelled documents."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = features(texts_of(batch.column("text")))
        return pa.record_batch({"label": batch.column("label"), "x": pa.array(list(x), pa.list_(pa.float64()))})

    rows = map_texts(labelled_sample(documents, labels, "quality", 5, 0, TRAINING_DOCUMENTS), measure, "label int, x array<double>").toPandas()
    rows = rows.iloc[np.lexsort(np.stack(rows["x"]).T)] if len(rows) else rows  # sums don't depend on task order
    return fit(np.stack(rows["x"]) if len(rows) else np.empty((0, len(FEATURES))), rows["label"].to_numpy(float))


def with_quality(documents: DataFrame, model: AdditiveModel, column: str = "quality_score") -> DataFrame:
    """All columns of ``documents`` and the score of the text."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(features(texts_of(batch.column("text")))))], [*batch.schema.names, column])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_texts(documents, work, f"{fields}, `{column}` double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fifth."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = with_quality(documents.select(F.col("doc_id").cast("long"), "text"), learn(documents, labels), "score")
    return scored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
