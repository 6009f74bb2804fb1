"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from killboard.llm import spelling


def one_apart(a, b):
    """Whether one inserted, deleted or replaced code point leads from a to b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, least_chars=5, least_times=3):
    lower = lambda w: re.sub("[A-Z]", lambda m: m.group().lower(), w)
    counts = Counter(lower(w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= least_chars and n >= least_times}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(2)  # all words are made up
    texts = [None, "", "--", "ABCDE abcde Éabcd éabcd", "$abcd$ x_abcde1"]
    long = "ab" * 32
    base = ["aaaaa", "abcab", "aabbaa", "étéÿà", long, long + "a", long * 40]
    for _ in range(400):
        word = rng.choice(base)
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            i = rng.randrange(len(word) + 1) if len(word) < 50 else rng.choice([0, 3, len(word) - 1])
            word = word[:i] + rng.choice(["", "a", "b", "é"]) + word[i + rng.choice([0, 1]):]
        texts.append(" ".join([word] * rng.choice([1, 2, 3, 9])))
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = spelling.group_spellings(docs).collect()
    want = plain(texts)
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert any(f and r != f for _, f, r, *_ in want) and any(len(w) > 65 and f for w, f, *_ in want)


def test_no_texts_have_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.group_spellings(docs).count() == 0
