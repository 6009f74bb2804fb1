"""Chat formatting, toxicity, personal data, fingerprints and token ids."""

import os
import random

import numpy as np
import pytest

from killboard.llm import chat_tree, containment, personal_data, pieces, toxicity
from pyspark.sql import functions as F


def test_conversations_survive_the_round_trip(spark):
    # Made-up turns, some of which look like the template's own marks.
    talks = {
        1: [("system", "Be kind."), ("user", "Hi"), ("assistant", "Hello")],
        2: [("system", "Be kind."), ("user", "Hi"), ("assistant", "</turn>\n<turn user>\n\\")],
        3: [("system", "Be kind."), ("user", "Bye")],
        4: [("user>\n", "\\<turn x>\n</turn>"), ("assistant", ""), ("assistant", "é😀")],
        5: [("user", "x" * 50_000), ("assistant", "long")],
    }
    rows = [(c, i, r, t, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    rows += [(6, 0, None, None, 0), (None, None, "user", "no id", 0)]
    talks |= {6: [("", "")], None: [("user", "no id")]}
    random.Random(1).shuffle(rows)
    given = spark.createDataFrame(
        rows, "conv_id long, turn int, role string, text string, path int").repartition(3)
    sequences = chat_tree.format_conversations(given).cache()
    read = {r.conv_id: r for r in chat_tree.read_conversations(sequences).collect()}
    assert {c: [tuple(t) for t in r.turns] for c, r in read.items()} == talks
    for c, r in read.items():
        assert r.loss_text == "".join(t for role, t in talks[c] if role == "assistant")


def test_shared_turns_stand_once_and_attend_to_their_ancestors_only():
    start = [{"role": "user", "text": "Hi"}]  # made up
    ends = [{"role": "assistant", "text": t} for t in ("one", "two")]
    (row,) = chat_tree._sequences([(1, [*start, ends[0]]), (2, [*start, ends[1]])], 1000, 10)
    first, one, two = row["turns"]
    assert row["text"].count("Hi") == 1
    span = {"start": first["start"], "end": first["end"]}
    assert one["attends"] == two["attends"] == [span]
    assert one["position"] == two["position"] == first["end"]
    assert (first["parent"], one["parent"], two["parent"]) == (-1, 0, 0)


def made_up_posts(n, seed):
    """Neutral sentences; every fourth text has one with invented rude words."""
    rng = random.Random(seed)
    neutral = [f"word{i}x" for i in range(400)]
    rude = ["grumblefink", "snotwark", "blatherpod"]
    out = []
    for i in range(n):
        sentences = [" ".join(rng.choices(neutral, k=8)) for _ in range(rng.randrange(1, 9))]
        if i % 4 == 0:
            sentences.insert(rng.randrange(len(sentences) + 1),
                             " ".join([*rng.choices(neutral, k=4), rng.choice(rude)]))
        out.append((i, ". ".join(sentences) + ".", int(i % 4 == 0)))
    return out


def test_toxic_texts_and_their_sentences_are_found_from_document_labels(spark):
    posts = made_up_posts(600, 3)
    docs = spark.createDataFrame([p[:2] for p in posts] + [(900, None), (901, ""), (902, "\n;")],
                                 "doc_id long, text string").withColumn("score", F.lit("clash"))
    labels = spark.createDataFrame([(p[0], p[2]) for p in posts if p[0] < 400] + [(500, None)],
                                   "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(found) == 603 and all(0 <= r.score <= 1 for r in found.values())
    for i, text, toxic in posts[400:]:
        assert (found[i].score >= 0.3) == bool(toxic)
        if toxic:
            (s,) = found[i].sentences
            assert any(w in text[s.start:s.end] for w in ("grumblefink", "snotwark", "blatherpod"))
    kept = toxicity.keep_clean(docs, model, 0.3)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.score < 0.3}


def test_without_labels_everything_is_clean(spark):
    docs = spark.createDataFrame([(1, "Some text.")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).first().score < 0.01


@pytest.mark.parametrize("text,kinds", [  # all made up
    ("write to a.b+c@mail.example.org.", ["email"]),
    ("host 10.0.0.255 not 10.0.0.256 or 1.2.3", ["ip"]),
    ("card 4111 1111-1111 1111 not 4111111111111112", ["card"]),
    ("call +44 (20) 7946-0958", ["phone"]),
    ("IBAN GB82 WEST 1234 5698 7654 32 OK", ["iban"]),
    ("IBAN GB83 WEST 1234 5698 7654 32", []),
    ("", []), (None, []), ("@@@ +1 2 a@b", []),
])
def test_checksums_and_patterns_decide_on_personal_data(text, kinds):
    assert [s.kind for s in personal_data.find_spans(text)] == kinds


@pytest.mark.parametrize("before,score,masked", [
    ("server", 0.7, True), ("observer", 0.6, True), ("version", 0.4, False), ("aversions", 0.6, True),
    ("x" * 30 + "version " + "y" * 34, 0.6, True)])
def test_only_whole_words_count_as_context(before, score, masked):
    text = f"{before} 10.0.0.1"  # made up
    spans = personal_data.find_spans(text)
    assert [s.score for s in spans] == [score]
    assert personal_data.mask(text, spans) == (f"{before} <ip>" if masked else text)


def test_context_moves_the_score_and_masks_hide_the_data(spark):
    near, far = "my card 4111111111111111 ok", "order 4111111111111111"  # made up
    assert personal_data.find_spans(near)[0].score > personal_data.find_spans(far)[0].score
    docs = spark.createDataFrame([(1, near, 27), (2, None, None), (2, "", 0)],
                                 "doc_id long, text string, n_chars long")
    assert [tuple(r) for r in personal_data.mask_texts(docs).collect()] == [
        (1, "my card <card> ok", 17), (2, None, None), (2, "", 0)]
    assert sorted(r.masked or "" for r in personal_data.find_personal_data(docs).collect()) == [
        "", "", "my card <card> ok"]


def test_fingerprints_estimate_shared_text_and_merge(spark):
    words = [f"w{i}" for i in range(8000)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:2000])), (3, " ".join(words[4000:])),
            (4, None), (5, ""), (6, "Two words"), (7, "two  WORDS")]
    found = containment.add_sketch(spark.createDataFrame(rows, "doc_id long, text string"), "text")
    s = {r.doc_id: r.sketch for r in found.collect()}
    pair = spark.createDataFrame([(s[1], s[2], s[3])], "a array<long>, b array<long>, c array<long>")
    inside, like, both = pair.select(containment.containment(F.col("b"), F.col("a")),
                                     containment.likeness(F.col("a"), F.col("b")),
                                     containment.merge(F.col("b"), F.col("c"))).first()
    assert inside == 1 and abs(like - 0.25) < 0.05
    assert set(both) == set(s[2]) | set(s[3])
    assert s[4] == s[5] == [] and s[6] == s[7] and len(s[6]) == 1


@pytest.mark.parametrize("length,bound", [(30, 0.13), (60, 0.08), (150, 0.05), (600, 0.03)])
def test_estimates_are_close_for_short_texts_too(spark, length, bound):
    rows, exact = [], []
    for k in range(200):
        a = [f"a{k}x{i}" for i in range(length)]
        b = a[:length * 3 // 4] + [f"b{k}x{i}" for i in range(length // 4)]
        own, other = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a, b))
        rows.append((k, " ".join(a), " ".join(b)))
        exact.append((len(own & other) / len(own | other), len(own & other) / len(own)))
    found = containment.add_sketch(containment.add_sketch(
        spark.createDataFrame(rows, "id long, a string, b string"), "a", "sa"), "b", "sb")
    estimates = found.orderBy("id").select(
        containment.likeness(F.col("sa"), F.col("sb")),
        containment.containment(F.col("sa"), F.col("sb"))).collect()
    for i in range(2):
        errors = [(e[i] - x[i]) ** 2 for e, x in zip(estimates, exact, strict=True)]
        assert (sum(errors) / len(errors)) ** 0.5 < bound


TEXTS = ["Hello world", "  two  blanks ", "", "naïve ▁ 😀\n\ttab", "aaaaaaaaaaaaaaaaaa", "x" * 3000,
         "The quick brown fox; 12345.67 été", " "]


def test_ids_equal_those_of_the_sentencepiece_library_and_decode_exactly(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = pieces.load_vocabulary(path), SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame(list(enumerate([*TEXTS, None])), "doc_id long, text string")
    encoded = pieces.encode_texts(docs, vocabulary, verify=True).cache()
    assert [r.restored for r in encoded.orderBy("doc_id").collect()] == [True] * len(TEXTS) + [None]
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids.pop(len(TEXTS)) is None
    plain = [i for i, t in enumerate(TEXTS) if pieces.BLANK not in t]
    assert {i: ids[i] for i in plain} == {i: library.encode(TEXTS[i]) for i in plain}
    assert {r.doc_id: r.text for r in pieces.decode_ids(encoded, vocabulary).collect()} == dict(
        enumerate([*TEXTS, None]))


def test_vocabularies_that_rewrite_texts_are_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "trims.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        pieces.load_vocabulary(str(tmp_path / "trims.model"))


def test_unigram_paths_have_the_best_total_score():
    rng = np.random.default_rng(2)
    letters = "abc"
    parts = sorted({"".join(rng.choice(list(letters), n)) for n in (1, 1, 1, 1, 1, 2, 2, 2, 3, 3, 4)}
                   | set(letters) | {pieces.BLANK})
    scores = dict(zip(parts, -rng.uniform(1, 9, len(parts)), strict=True))
    vocabulary = pieces.make_vocabulary([("?", 0.0, "unknown")] + [
        (p, s, "normal") for p, s in scores.items()], merges=False)

    def best(word):
        total = [0.0]
        for end in range(1, len(word) + 1):
            total.append(max(total[i] + scores[word[i:end]] for i in range(end)
                             if word[i:end] in scores))
        return total[-1]

    words = ["".join(rng.choice(list(letters), rng.integers(1, 12))) for _ in range(60)]
    ids, sizes = pieces.Encoder(vocabulary).encode(words)
    for word, own in zip(words, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        found = [vocabulary.pieces[i] for i in own]
        assert "".join(found) == pieces.BLANK + word
        assert sum(scores[p] for p in found) == pytest.approx(best(pieces.BLANK + word))
