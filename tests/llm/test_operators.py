"""The corpus operators against plain versions of themselves, on small and odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chromalog.llm import (
    decontamination, packing, phrase_fingerprints, quality, repeated_bytes, repeated_spans, text_likelihood, token_counts, toxicity,
)
from chromalog.llm.text import Texts

SCHEMA = "doc_id long, text string, row long, batch string, n long"


def some_text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(["", "Lo", "mi"]) + rng.choice("ka te ru so ni pe lu ga".split()) * rng.randint(1, 2) + rng.choice(["", "x", "y", "z", "é", ".", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    plain = [some_text(rng, rng.choice([1, 2, 30, 90, 150])) for _ in range(60)]
    near = [" ".join(w if rng.random() > 0.03 else "changed" for w in plain[k % 8].split(" ")) for k in range(30)]
    rows = list(enumerate([*plain, *near, *plain[:5], None, "", " \n\t ", "word", "漢字 🙂 <s>", "ab" * 3000, some_text(rng, 9000)]))
    return [*rows, rows[3], (None, plain[9]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "b", None) for i, t in texts], SCHEMA)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_repeated_bytes_are_those_of_every_window(documents, texts):
    size, raw = repeated_bytes.LENGTH, [(t or "").encode() for _, t in texts]
    seen: dict[bytes, int] = {}
    for x in raw:
        for k in range(len(x) - size + 1):
            seen[x[k : k + size]] = seen.get(x[k : k + size], 0) + 1
    want = []
    for (i, _), x in zip(texts, raw, strict=True):
        gone = np.zeros(len(x), bool)
        for k in range(len(x) - size + 1):
            if seen[x[k : k + size]] > 1:
                gone[k : k + size] = True
        want.append((i or -1, len(x), int(gone.sum()), np.frombuffer(x, np.uint8)[~gone].tobytes()))
    found = repeated_bytes.without_repeated_bytes(documents).collect()
    assert sorted((r.doc_id or -1, r.n_bytes, r.n_removed, bytes(r.kept)) for r in found) == sorted(want)


def test_later_copies_of_a_passage_go(spark):
    rng = random.Random(1)
    passage = ". ".join(some_text(rng, 12).replace(".", "").replace("\n", "") for _ in range(5)) + "."
    rows = [(k, f"Own beginning {k} of this one.\n{passage}\nAnd its own end {k * 7}.", 1, "b", None) for k in range(4)] + [(9, None, 1, "b", None), (10, "", 1, "b", None)]
    found = {r.doc_id: r for r in repeated_spans.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0].text == rows[0][1] and found[0].removed_bytes == 0
    for k in (1, 2, 3):
        assert found[k].text.split() == f"Own beginning {k} of this one. And its own end {k * 7}.".split()
    assert found[9].text is None and found[10].text == ""


@pytest.mark.parametrize("mark", ["", "."])
def test_copies_that_begin_inside_a_sentence_go(spark, mark):
    rng = random.Random(6)
    some = lambda n: [f"w{rng.randrange(10**9)}" + (mark if rng.random() < 0.07 else "") for _ in range(n)]
    rows, shared = [], {}
    for k in range(100):
        passage = some(55)
        for i in (2 * k, 2 * k + 1):
            before, after = some(rng.randrange(60)), some(rng.randrange(60))
            rows.append((i, " ".join([*before, *passage, *after]), 1, "b", None))
            shared[i] = set(passage)
    found = {r.doc_id: r.text for r in repeated_spans.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, *_ in rows:
        gone = set(text.split()) - set(found[i].split())
        assert gone <= shared[i] and (len(gone) >= repeated_spans.RUN_WORDS if i % 2 else not gone)


def test_columns_of_any_name_are_kept(spark):
    rng = random.Random(3)
    passage = some_text(rng, 90)
    rows = [(k, f"{passage} {k}", k + 10, f"r{k}", k + 0.5) for k in range(3)]
    found = repeated_spans.without_repeats(spark.createDataFrame(rows, "doc_id int, text string, row long, ranges string, own_0 double"))
    assert found.columns == ["doc_id", "text", "row", "ranges", "own_0", "removed_bytes"]
    assert sorted((r.doc_id, r.row, r.ranges, r.own_0) for r in found.collect()) == [(k, *rest) for k, _, *rest in rows]


def test_longer_new_words_are_less_likely(spark):
    rng = random.Random(7)
    letters = "".join(rng.choice("abcdefghij") for _ in range(5000))
    rows = [(0, "some words to learn from", 1, "b", None), *((n, letters[:n], 1, "b", None) for n in (10, 1000, 5000))]
    found = {r.doc_id: r.score for r in text_likelihood.score_texts(spark.createDataFrame(rows, SCHEMA), F.expr("doc_id = 0")).collect()}
    assert found[10] > found[1000] > 4 * found[1000] > found[5000] > -np.inf


def test_only_windows_within_reach_of_an_item_are_compared():
    # Three windows of four words. The first has no word of the items, the second one, the third all.
    low, high = np.array([0, 4, 8]), np.array([4, 8, 12])
    weight = np.arange(13.0)
    reach = np.concatenate([[0.0], np.cumsum([0, 0, 0, 0, 0.5, 0, 0, 0, 0.5, 0.5, 0.5, 0.5])])
    assert decontamination.hopeful(low, high, weight, reach, 2.0).tolist() == [2]


def test_leaks_and_edited_leaks_are_found(spark):
    rng = random.Random(2)
    noun = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(4))
    items = [(k, " ".join(noun() for _ in range(30)) + ".") for k in range(20)] + [(50, None), (51, "")]
    other = lambda n: " ".join(noun() for _ in range(n))
    edited = " ".join(w if k % 7 else "other" for k, w in enumerate(items[4][1].split()))
    rows = [(1, f"{other(80)} {items[3][1]} {other(300)}"), (2, f"{other(50)} {edited}"), (3, other(400)), (4, None), (5, "")]
    documents = spark.createDataFrame([(i, t, 1, "b", None) for i, t in rows], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(documents, benchmark).collect()} == {(1, 3), (2, 4)}
    assert {r.doc_id for r in decontamination.without_leaks(documents, benchmark).collect()} == {3, 4, 5}
    assert decontamination.leaks(documents, benchmark.limit(0)).count() == 0


def test_long_items_are_found(spark):
    rng = random.Random(8)
    other = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    items = [(k, other(400)) for k in range(20)]
    rows = [(k, f"{other(50)} {text} {other(70)}", 1, "b", None) for k, text in items] + [(99, other(500), 1, "b", None)]
    found = decontamination.leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.common) for r in found.collect()) == [(k, k, 1.0) for k in range(20)]


def test_items_without_their_last_sentence_are_found(spark):
    rng = random.Random(9)
    other = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    question = other(28)
    rows = [(1, f"{other(40)} {question}. {other(40)}"), *((k, other(60)) for k in range(2, 40))]
    documents = spark.createDataFrame([(i, t, 1, "b", None) for i, t in rows], SCHEMA)
    items = spark.createDataFrame([(1, f"{question}. Yes indeed.", None), (2, f"{question}.", "made up")], "item_id long, text string, answer string")
    assert [r.item_id for r in decontamination.leaks(documents, items).collect()] == [1]
    assert [r.item_id for r in decontamination.leaks(documents, items.drop("answer").where("item_id = 1")).collect()] == [1]


def test_probabilities_after_any_context_sum_to_one():
    rng = np.random.default_rng(3)
    data = rng.choice(np.frombuffer(b"abcd ", np.uint8), 4000)
    texts = Texts(data, np.array([0, 1500, 1500, 4000]))
    keys, first = text_likelihood.grams(texts, text_likelihood.words_of(texts))
    assert first[2] - first[1] == 1  # the empty text is its end symbol
    key, n = np.unique(keys, return_counts=True)
    orders = []
    for k in range(text_likelihood.ORDER + 1):
        short, which = np.unique(key & text_likelihood._mask(k + 1), return_inverse=True)
        count = np.bincount(which, n).astype(int)
        orders.append((short[count > 2], count[count > 2]))
    trie = text_likelihood.Trie(orders)
    for context in [0, *keys[::500].tolist()]:
        every = (np.uint64(context) >> np.uint64(8) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert (10 ** trie.score(every)).sum() == pytest.approx(1)


def test_word_model_counts_training_tokens(documents, texts):
    found = text_likelihood.score_texts(documents, F.expr("doc_id < 50")).collect()
    seen: dict[bytes, int] = {}
    for i, t in texts:
        for w in [*words(t), b""] if i is not None and i < 50 else []:
            seen[w] = seen.get(w, 0) + 1
    total = sum(seen.values())
    base = lambda t: sum(np.log10((seen.get(w, 0) + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in [*words(t), b""])
    assert sorted(r.base_score for r in found) == pytest.approx(sorted(base(t) for _, t in texts))
    assert {r.train_tokens for r in found} == {total} and all(r.score < 0 for r in found)


def test_fingerprints(documents, texts):
    for _, text in texts[:40]:
        symbols, plain, start, ends = [ord(c) for c in text], set(), 0, []
        for end in range(1, len(symbols) + 1):
            if text[start:end] not in plain:
                plain.add(text[start:end])
                ends.append(end)
                start = end
        assert list(phrase_fingerprints.phrases(symbols).values()) == ends
    found = phrase_fingerprints.compare_with_edits(documents).collect()
    assert len(found) == len(texts)
    marks = {r.doc_id: r.fingerprint for r in found}
    assert marks[0] == marks[90] and marks[96] == marks[95] == ""
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)


def test_token_counts_equal_the_library(documents, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = token_counts.count_tokens(documents, path).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in found) == sorted((i or -1, len(library.encode(t or ""))) for i, t in texts)


def test_every_token_is_packed_once(documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, most = Tokenizer.from_file(path), 512
    ids = {i: np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], np.uint32) for i, t in texts if i is not None}
    found = packing.pack(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), path, most).toPandas()
    for r in found.itertuples():
        assert zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    assert found.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    found = found.sort_values(["sequence_id", "offset"])
    filled = found.groupby("sequence_id").length.cumsum()
    assert (filled - found.length == found.offset).all() and filled.max() <= most


def test_quality_and_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        text, toxic, good = some_text(rng, 60), i % 5 == 0, i % 3 != 0
        if toxic:
            text = f"{text} nasty vile rotten {text[:40]}"
        rows.append((i, text if good else " | ".join(text.upper().split()), 1, "b", None))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000, None, 1, "b", None), (1001, "", 1, "b", None)]
    documents, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {r.doc_id: r for r in labels.collect()}
    model = quality.learn(documents, labels)
    scored = quality.with_quality(documents, model).collect()
    assert len(scored) == 602 and np.mean([(r.quality_score > 0.5) == truth[r.doc_id].quality for r in scored if r.doc_id < 600]) > 0.97
    sample = toxicity.labelled_sample(documents, labels, "toxic", 4, 2, 10_000)
    scored = toxicity.score_toxicity(documents, toxicity.fit(sample)).collect()
    assert len(scored) == 602 and np.mean([(r.score > 0.3) == truth[r.doc_id].toxic for r in scored if r.doc_id < 600]) > 0.97
    empty = toxicity.fit(sample.limit(0))
    assert max(r.score for r in toxicity.score_toxicity(documents, empty).collect()) == pytest.approx(0)
