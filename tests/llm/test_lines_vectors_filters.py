"""Repeated lines, vector clusters and the filter audit against plain versions of themselves.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest

from chromalog.llm import filter_audit, repeated_lines, vector_clusters

SCHEMA = "doc_id long, text string, source string, name long, mask string, count long"
LAST = float("inf")


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    word = lambda: rng.choice(["ka", "Te", "ru", "SO", "né", "$x", "漢字", "pilot"]) * rng.randint(1, 2)
    lines = [" ".join(word() for _ in range(rng.randint(0, 12))) for _ in range(60)]
    edited = lambda line: rng.choice([line, line.upper(), f"  {line}\t", f"{line}\r", line])
    rows = list(enumerate("\n".join(edited(rng.choice(lines)) for _ in range(rng.randint(1, 9))) for _ in range(150)))
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, lines[0] + "\n" + lines[0]), (204, " \n" * 3), (205, "long line " * 9000), (206, "long line " * 9000 + "\n" + lines[1])]
    return [*rows, rows[5], rows[5], (None, rows[7][1]), (None, None), (207, rows[7][1])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, None if k % 7 == 0 else "ab"[k % 2], 1, "m", None) for k, (i, t) in enumerate(texts)], SCHEMA)


def test_lines_stay_in_the_first_document_that_holds_them(documents, texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\v\f\r").translate(lower)
    first: dict[str, float] = {}
    for i, t in texts:
        for line in (t or "").split("\n"):
            first[key(line)] = min(first.get(key(line), LAST), LAST if i is None else i)
    want = []
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < repeated_lines.SHORTEST or first[key(x)] == (LAST if i is None else i)]
        want.append((str(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = repeated_lines.without_repeated_lines(documents).collect()
    assert sorted((str(r.doc_id), r.n_lines, r.n_dropped, r.kept) for r in found) == sorted(want)
    assert all((r.most_documents > 1) == (r.n_dropped > 0) for r in found)


def test_perfect_hash_numbers_every_key_once():
    rng = np.random.default_rng(1)
    lines, marks = rng.integers(0, 1 << 63, (2, 20_000)).astype(np.uint64)
    lines[1] = lines[0]  # told apart by their marks alone
    numbers = repeated_lines.PerfectHash.of(lines, marks)
    assert sorted(numbers(lines, marks)) == list(range(len(lines)))
    assert len(numbers.bits) < len(lines) * 5 / 8
    others = numbers(marks, lines)
    assert others.min() >= 0 and others.max() < len(lines)


def test_clusters_are_those_of_all_distances(spark):
    rng = random.Random(4)
    vectors = [[float(rng.choice([-1, 0, 0.5, 1])) + rng.choice([0, 0, rng.random()]) for _ in range(8)] for _ in range(400)]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(500 + i, v, 1) for i, v in enumerate(vectors[:90])] + [(3, vectors[8], 1)]
    rows += [(900, None, 1), (901, [], 1), (902, [1.0] * 7, 1), (903, [None] + [1.0] * 7, 1), (904, [math.inf] * 8, 1), (905, [math.nan] * 8, 1), (906, [1e300] * 8, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(5)
    found, centroids = vector_clusters.clustered(frame, clusters=6, rounds=2, size=8)
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, _ in rows if i < 900]
    want = [v for _, v in sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)[:6]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(want))
    for _ in range(2):
        own = [[v for _, v in kept if nearest(v)[1] == k] for k in range(6)]
        want = [[sum(x) // len(x) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, want, strict=True)]
    assert centroids.tolist() == want
    assert sorted((r.vec_id, r.distance, r.cluster) for r in found.collect()) == sorted((i, *nearest(v)) for i, v in kept)
    assert vector_clusters.clustered(frame.limit(0))[0].count() == 0


def test_filters_in_every_order_equal_their_application_one_by_one(spark, documents, texts):
    marks = {i: (i % 2, int(i % 5 == 0)) for i, _ in texts if i is not None and i % 3}
    labels = spark.createDataFrame([(i, *x) for i, x in marks.items()], "doc_id long, quality int, toxic int")
    rows = documents.collect()
    first: dict[str, int] = {}
    for r in rows:
        if r.doc_id is not None:
            first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)

    def failed(r) -> set[str]:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": r.doc_id is not None and first[text] < r.doc_id,
        }
        return {x for x, fails in tests.items() if fails}

    want, share, marked = {}, {}, [(r, failed(r), marks.get(r.doc_id, (0, 0))) for r in rows]
    for part in {r.source or "" for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [x for x in marked if (x[0].source or "") == part]
            everything = left
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                fails = sum(letter in x[1] for x in everything)
                want[part, order, step] = (len(left), len(gone), fails - len(gone), sum(x[1] == {letter} for x in everything), sum(x[2][0] for x in gone), sum(x[2][1] for x in gone))
                share[part, letter] = share.get((part, letter), 0) + len(gone)
    found = filter_audit.filter_interactions(documents, labels).collect()
    assert len(found) == len(want)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.filter_interactions(documents.limit(0), labels).count() == 0


def test_no_documents_no_lines(spark):
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
