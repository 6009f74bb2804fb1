"""Score texts for toxicity and point out the offending sentences.

Only whole documents carry labels, but offence sits in single sentences. The
model therefore learns from multiple instances: a logistic model scores each
sentence, and a document is toxic unless all its sentences are clean
(noisy-or). Trained on document labels alone, the same weights then tell which
sentences made a document toxic.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killboard.llm.batches import map_rows

#: Labelled documents that the model is fitted on at most; they and all their words fit the driver.
MAX_TRAINING_DOCUMENTS = 12_000
#: Distinct weights; features share them by hash.
BUCKETS = 1 << 18
#: A sentence at least this likely to offend is listed.
OFFENDING = 0.3

_SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]*")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count beside the word, since endings vary.
_STEMS = (4, 5, 6)


def _features(word: str) -> list[int]:
    """Buckets of a lower-case word and its beginnings."""
    parts = [word] + [f"{word[:n]}*" for n in _STEMS if len(word) >= n]
    return [zlib.crc32(p.encode()) % BUCKETS for p in parts]


def _sentences(text: str) -> list[tuple[int, int]]:
    """Bounds of the sentences that hold letters; all of a text without any."""
    found = [m.span() for m in _SENTENCE.finditer(text) if _LETTERS.search(text, *m.span())]
    return found or [(0, len(text))]


@dataclass(frozen=True)
class SentenceModel:
    """Weights by bucket and the score of a sentence without words."""

    weights: np.ndarray
    bias: float

    def scorer(self):
        """Function from a text to its sentences' bounds and probabilities."""
        weights, bias, known = self.weights, self.bias, {}

        def weight(word: str) -> float:
            if (w := known.get(word)) is None:
                if len(known) > 500_000:
                    known.clear()
                w = known[word] = float(weights[_features(word)].sum())
            return w

        def run(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
            bounds = _sentences(text)
            low = text.lower()
            if len(low) != len(text):  # a few capitals grow; their words then keep their case
                low = text
            z = np.array([bias + sum(map(weight, _LETTERS.findall(low, *b))) for b in bounds])
            return bounds, 1 / (1 + np.exp(-np.clip(z, -60, 60)))

        return run


def document_score(sentences: np.ndarray) -> float:
    """Probability that any of the sentences offends."""
    return float(-np.expm1(np.log1p(-np.minimum(sentences, 1 - 1e-12)).sum()))


def _telling(words: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which buckets occur clearly more often in toxic documents than in others."""
    count = np.zeros((2, BUCKETS))
    for w, t in zip(words, toxic, strict=True):
        count[int(t), np.unique(w)] += 1
    share = (count + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
    return (count[1] >= 3) & (share[1] > 1.5 * share[0])


def fit(words: list[np.ndarray], sentences: list[np.ndarray], toxic: np.ndarray,
        steps: int = 300, rate: float = 0.1, decay: float = 1e-5) -> SentenceModel:
    """Fit sentence weights to document labels by gradient ascent (Adam).

    For each document, ``words`` holds the buckets of all its sentences one
    after another, ``sentences`` how many each of them has, and ``toxic`` its
    label. Only buckets that tell toxic documents from others get a weight.
    """
    toxic = np.asarray(toxic, bool)
    if not toxic.any():
        return SentenceModel(np.zeros(BUCKETS), -20.0)
    keep = _telling(words, toxic)
    documents = np.array([len(s) for s in sentences])
    sentence = np.repeat(np.arange(documents.sum(), dtype=np.int32), np.concatenate(sentences))
    words = np.concatenate(words)
    sentence = sentence[keep[words]]
    used, words = np.unique(words[keep[words]], return_inverse=True)
    document = np.repeat(np.arange(len(documents)), documents)
    w = np.zeros(len(used) + 1)
    w[-1] = -np.log(documents.mean() * 10)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(sentence, w[words], len(document))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-9)), len(documents))
        # d log L / dz: -p for a clean document, p (1 - P) / P for one toxic with probability P.
        odds = np.exp(clean) / np.clip(-np.expm1(clean), 1e-9, 1)
        g = p * np.where(toxic, odds, -1.0)[document]
        grad = np.append(np.bincount(words, g[sentence], len(used)), g.sum()) / len(documents)
        grad[:-1] -= decay * w[:-1]
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad ** 2
        w += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[used] = w[:-1]
    return SentenceModel(weights, float(w[-1]))


def train(docs: DataFrame, labels: DataFrame,
          max_documents: int = MAX_TRAINING_DOCUMENTS) -> SentenceModel:
    """Learn from labelled documents.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; other
    values and nulls are left out). Of more than ``max_documents`` labelled
    documents, those whose ids have the lowest hashes are taken: that bounds
    what the driver holds. Without a toxic document all texts count as clean.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(max_documents))

    def rows(cols):
        known: dict[str, list[int]] = {}
        words, sizes = [], []
        for text in cols["text"]:
            low = (text or "").lower()
            flat, size = [], []
            for b in _sentences(low):
                before = len(flat)
                for w in _LETTERS.findall(low, *b):
                    flat += known.get(w) or known.setdefault(w, _features(w))
                size.append(len(flat) - before)
            words.append(np.array(flat, np.int32))
            sizes.append(np.array(size, np.int32))
        return {"toxic": cols["toxic"], "words": words, "sentences": sizes}

    # The ids are at most max_documents, so a broadcast spares the texts a shuffle.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_rows(sample, rows, "toxic int, words array<int>, sentences array<int>").toArrow()
    lists = lambda name: [x.values.to_numpy() for x in found.column(name)]
    return fit(lists("words"), lists("sentences"), found.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Each document's score and its offending sentences.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    score (0 to 1) and sentences (start, end, score: code points of those that
    score ``OFFENDING`` or more). Null and empty texts score as one sentence
    without words; repeated rows give repeated results.
    """
    def rows(cols):
        scorer = model.scorer()
        out = {"doc_id": cols["doc_id"], "score": [], "sentences": []}
        for text in cols["text"]:
            bounds, p = scorer(text or "")
            out["score"].append(document_score(p))
            out["sentences"].append([
                {"start": bounds[i][0], "end": bounds[i][1], "score": float(p[i])}
                for i in np.flatnonzero(p >= OFFENDING)])
        return out

    return map_rows(docs.select("doc_id", "text"), rows,
                    "doc_id bigint, score double, "
                    "sentences array<struct<start:int,end:int,score:double>>")


def keep_clean(docs: DataFrame, model: SentenceModel, toxic_from: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores below ``toxic_from``."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = model.scorer()
        return pd.Series([document_score(scorer(t or "")[1]) for t in texts], dtype="float64")

    return docs.where(score("text") < toxic_from)
