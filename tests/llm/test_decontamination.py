"""Benchmark passages against a search for every window in every text."""

import random
import re

import numpy as np
import pytest

from killboard.llm import decontamination as D
from killboard.llm.phrase_index import PhraseIndex, suffix_order

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def plain(texts, items, window):
    """For each text: number of words, words that are hit, items with a match."""
    out = []
    for text in texts:
        own, hit, ids = words(text), set(), set()
        for item_id, item in items:
            known = words(item)
            n = min(window, len(known))
            some = {tuple(known[i:i + n]) for i in range(len(known) - n + 1)} if n else set()
            for i in range(len(own) - n + 1):
                if tuple(own[i:i + n]) in some:
                    hit.update(range(i, i + n))
                    ids.update([str(item_id)] if item_id is not None else [])
        out.append((len(own), hit, sorted(ids)))
    return out


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    for codes in ([0], [1] * 40 + [0], [*rng.integers(1, 4, 300), 0], [*([3, 1, 2] * 50), 0]):
        codes = np.array(codes)
        want = sorted(range(len(codes)), key=lambda i: codes[i:].tolist())
        assert suffix_order(codes).tolist() == want


@pytest.mark.parametrize("size,step", [(2, 1), (5, 4), (70, 16)])
def test_phrases_are_located(size, step):
    rng = np.random.default_rng(size)
    codes = rng.integers(1, size + 1, 500)
    index = PhraseIndex(codes, step)
    phrases = np.concatenate([codes[:60], rng.integers(1, size + 3, 60)])
    for n in (1, 2, 3):
        starts = np.arange(len(phrases) - n + 1)
        phrase, place = index.search(phrases, starts, n)
        want = {(p, i) for p in starts for i in range(len(codes) - n + 1)
                if (codes[i:i + n] == phrases[p:p + n]).all()}
        assert len(phrase) == len(want)
        assert set(zip(phrase.tolist(), place.tolist())) == want


@pytest.mark.parametrize("item_bytes", [10_000_000, 400])
def test_spans_equal_those_of_every_window(spark, item_bytes):
    rng = random.Random(4)  # all texts here are made up
    prose = lambda n: [rng.choice(["Le", "été", "of", "x1", "THE", "\U0001F600", "ab", "b"])
                       for _ in range(n)]
    items = [(i, " ".join(prose(rng.choice([0, 1, 3, 6, 25])))) for i in range(3, 25)]
    items += [(5, items[4][1]), (None, " ".join(prose(9))), (30, None), (31, "... !")]
    texts = [None, "", "--", "\x00a\x7fb"]
    for _ in range(60):
        own = prose(rng.choice([2, 8, 90]))
        passage = (rng.choice(items)[1] or "").split()
        at = rng.randrange(len(own))
        own[at:at] = passage[rng.randrange(3):]
        texts.append(rng.choice([" ", "\n", ", "]).join(own))
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    found = D.find_contamination(docs, table, 5, item_bytes).collect()
    assert len(found) == len(texts)
    want = plain(texts, items, 5)
    for r in found:
        n, hit, ids = want[r.doc_id]
        got = {s.word + k for s in r.spans for k in range(s.words)}
        assert (r.n_words, got, r["items"]) == (n, hit, ids)
        for s in r.spans:
            assert words(texts[r.doc_id][s.start:s.end]) == \
                words(texts[r.doc_id])[s.word:s.word + s.words]


def test_passages_are_cut(spark):
    passage = "one two three four five"  # made up
    docs = spark.createDataFrame([(1, f"Before {passage}, after."), (2, "Nothing."), (3, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([("q", passage)], "item_id string, text string")
    found = D.find_contamination(docs, items, 5)
    left = dict(map(tuple, D.remove_contamination(docs, found).collect()))
    assert left == {1: "Before , after.", 2: "Nothing.", 3: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    row = D.find_contamination(docs, items).first()
    assert (row.n_words, row.spans, row["items"]) == (2, [], [])
    assert D.find_contamination(docs.limit(0), items).count() == 0
