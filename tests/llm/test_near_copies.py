"""Near-copies, repeated passages and near vectors against comparisons of all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from killboard.llm import cap_filters, repeated_passages, set_links, shingle_join
from killboard.llm.components import connected_components


def reachable(ids, links):
    """The smallest id that each id reaches."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def shingles(text, size):
    words = (text or "").lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def edited_copies(seed, texts, copies):
    """Made-up texts and copies of them with a few words exchanged."""
    rng = random.Random(seed)
    out = []
    for _ in range(texts):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 12, 60, 300]))]
        for _ in range(copies):
            own = list(words)
            for _ in range(rng.randrange(6)):
                own[rng.randrange(len(own))] = f"x{rng.randrange(5000)}"
            out.append(" ".join(own))
    return out


@pytest.mark.parametrize("size,percent", [(5, 80), (4, 85)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    texts = [*edited_copies(7, 25, 8), None, None, "", "  \t", "One two", "one TWO", "\x85 a"]
    texts += [texts[0]] * 3
    rows = [(i * 3 - 20, t, "clash", 1, 2) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, size int, set_id int")
    sets = {d: shingles(t, size) for d, t, *_ in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = reachable(sets, links)
    found = shingle_join.group_near_copies(docs, size, percent).collect()
    assert sorted(map(tuple, found)) == sorted((d, len(sets[d]), low[d]) for d in sets)


def test_a_crowd_of_near_copies_makes_few_pairs(spark, monkeypatch):
    """Copies of one made-up text, most of which are too far from the lowest one to be linked to it."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(90)]
    texts = []
    for _ in range(150):
        own = list(base)
        for _ in range(rng.randrange(1, 5)):
            own[rng.randrange(90)] = f"x{rng.randrange(9000)}"
        texts.append(" ".join(own))
    sets = {i: shingles(t, 4) for i, t in enumerate(texts)}
    low = reachable(sets, [(a, b) for a, b in combinations(sets, 2)
                           if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])])
    made = []
    real = set_links._filter_pairs
    monkeypatch.setattr(set_links, "_filter_pairs", lambda pairs, *a: made.append(pairs.count())
                        or real(pairs, *a))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (1_000, 40):
        monkeypatch.setattr(set_links, "BLOCK", block)
        found = shingle_join.group_near_copies(docs, 4, 85).collect()
        assert {r.doc_id: r.component_id for r in found} == low
    assert len(set(low.values())) > 1 and max(made) < 150 * 20


def test_no_documents_have_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.group_near_copies(docs).count() == 0
    assert repeated_passages.find_repeats(docs).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for n in [1, 2, 5, 9, 20, 47, 130, 800]:
        for _ in range(40):
            a = np.unique(rng.integers(0, 2 ** 63, n).astype(np.uint64))
            swap = int(n * rng.uniform(0, 0.12))
            b = np.unique(np.concatenate(
                [a[swap:], rng.integers(0, 2 ** 63, swap).astype(np.uint64)]))
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                assert np.intersect1d(shingle_join.signatures(a, 80),
                                      shingle_join.signatures(b, 80)).size


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)]
    links += [(5, 5), (100, 3), (3, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    low = reachable({x for link in links for x in link}, links)
    assert dict(map(tuple, found)) == {i: c for i, c in low.items() if i != 5}


def test_repeated_passages_are_cut_from_all_but_one_document(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    line, inner = prose(60), f"{prose(30)}. {prose(30)}."  # made up
    near = line.split()
    near[30] = "other"
    texts = [f"{prose(40)}\n{line}\n{prose(40)}", f"{' '.join(near)}\n{prose(50)}",
             f"{prose(20)}. {inner} {prose(20)}.", f"{prose(45)}. {inner} {prose(9)}.",
             prose(70), None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string")
    repeats = repeated_passages.find_repeats(docs)
    assert {(r.doc_id, r.first_doc_id) for r in repeats.collect()} == {(1, 0), (3, 2)}
    left = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs, repeats).collect()}
    assert [left[i] for i in (0, 2, 4, 5, 6)] == [texts[i] for i in (0, 2, 4, 5, 6)]
    assert left[1] == texts[1][len(" ".join(near)):]
    assert inner not in left[3] and left[3].startswith(texts[3][:100])


def test_copied_runs_are_found_at_every_word_and_name_a_document_that_has_them(spark):
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(9000)}" + rng.choice(["", "", ".", ","]) for _ in range(n)]
    common = [*prose(5), "Thank", "you."]  # made up, as are all texts here
    texts = [[*prose(50), *common, *prose(9)]]
    for _ in range(30):
        own = prose(rng.choice([20, 90, 200]))
        for _ in range(2):
            other = rng.choice(texts)
            at, n = rng.randrange(len(other)), rng.choice([34, 35, 36, 60])
            place = rng.randrange(len(own))
            own[place:place] = [*other[at:at + n], *common]
        texts.append(own)
    plain = [[w.lower().strip(".,") for w in words] for words in texts]
    windows = [{tuple(p[i:i + 35]): i for i in range(len(p) - 34)} for p in plain]
    expected = {(d, i + k) for d, own in enumerate(windows) for w, i in own.items()
                if any(w in earlier for earlier in windows[:d]) for k in range(35)}
    docs = spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(texts)],
                                 "doc_id long, text string")
    found = set()
    for r in repeated_passages.repeated_runs(docs).collect():
        text = " ".join(texts[r.doc_id])
        first, n = len(text[:r.start].split()), len(text[r.start:r.end].split())
        assert n == r.words and r.first_doc_id < r.doc_id
        run, whole = plain[r.doc_id][first:first + n], plain[r.first_doc_id]
        assert any(whole[i:i + n] == run for i in range(len(whole)))
        found.update((r.doc_id, first + k) for k in range(n))
    assert found == expected and len({d for d, _ in found}) > 10


def test_repeated_words_are_those_of_all_windows(spark):
    rng, size = random.Random(5), 8
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randrange(4, 30))) for _ in range(12)]
    docs = [(i, " ".join(rng.choice(passages) if rng.random() < 0.7 else str(rng.random())
                         for _ in range(rng.randrange(9)))) for i in range(60)]
    docs += [docs[7], (70, "a " * 50), (71, "a " * 30), (72, None), (73, ""), (None, docs[3][1])]
    found = {}
    for r in repeated_passages.repeated_runs(
            spark.createDataFrame(docs, "doc_id long, text string"), size).collect():
        found.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    before: set[tuple[str, ...]] = set()
    for doc_id, text in dict(d for d in docs if d[0] is not None).items():
        spans = [m.span() for m in re.finditer(r"\S+", text or "")]
        windows = [tuple(text[a:b] for a, b in spans[i:i + size]) for i in range(len(spans) - size + 1)]
        hit = {c for i, w in enumerate(windows) if w in before
               for c in range(spans[i][0], spans[i + size - 1][1])}
        assert found.get(doc_id, set()) == hit, doc_id
        before.update(windows)


def test_a_common_sentence_does_not_decide_which_document_is_named(spark):
    common, passage = "Thank you all.", " ".join(f"w{i}" for i in range(40)) + "."  # made up
    docs = spark.createDataFrame([(0, common), (1, f"{passage} {common}"),
                                  (2, f"Before it. {passage} {common}")],
                                 "doc_id long, text string")
    runs = repeated_passages.repeated_runs(docs).collect()
    assert [(r.doc_id, r.first_doc_id, r.words) for r in runs] == [(2, 1, 43)]


def test_vector_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    centres = np.repeat(rng.normal(size=(40, 32)), 12, axis=0)
    v = centres + 0.2 * rng.normal(size=centres.shape)
    v[5] = v[6]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31]
    rows = [(i, x) for i, x in enumerate([*v.tolist(), *odd])] + [(None, v[0].tolist())]
    low = reachable(range(len(rows) - 1), np.argwhere(linked).tolist())
    want = {i: (int(linked[i].sum()) if i < len(v) else 0, low[i]) for i in low} | {None: (0, None)}
    found = cap_filters.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == want


def test_no_vectors_have_no_links(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert cap_filters.link_vectors(empty).count() == 0


def test_sets_hashed_together_keep_their_own_keys():
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 2 ** 64, n, np.uint64) for n in (1, 40, 5_000, 7)]
    together = repeated_passages.min_hash_keys([*sets, sets[1]], 11)
    alone = [repeated_passages.min_hash_keys([h], 11)[0] for h in sets]
    assert [k.tolist() for k in together] == [k.tolist() for k in [*alone, alone[1]]]
    assert len({k for keys in alone for k in keys.tolist()}) == 44


def test_a_task_gathers_few_keys_however_many_its_sets_have(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(set_links, "TASK_KEYS", 1_000)
    spark.range(0, 60, 1, 1).selectExpr(
        "id as set_id", "if(id < 50, transform(sequence(1, 100), i -> xxhash64(id, i)), null) as keys"
    ).write.parquet(f"{tmp_path}/units")
    units = spark.read.parquet(f"{tmp_path}/units")
    found = set_links._keys_by_task(units)
    tasks = found.selectExpr("spark_partition_id() as task").groupBy("task").count().collect()
    assert sum(t["count"] for t in tasks) == 5_000 and max(t["count"] for t in tasks) < 1_500
    want = units.selectExpr("set_id", "explode(keys) as key")
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
