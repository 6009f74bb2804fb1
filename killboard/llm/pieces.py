"""Encode texts to the ids of a SentencePiece vocabulary, and back.

Words are segmented on numpy arrays: words of equal length advance together,
and hashes of their substrings probe the sorted keys of the pieces. The model's
type says which segmentation is right. A unigram model wants the one with the
best total score, which the Viterbi algorithm finds, vectorised maxima storing
its back pointers. A BPE model's scores are ranks of merges, not
probabilities, so there the best-ranked neighbours merge until none are left.
Pieces never run over a word's end, so each distinct word is segmented once.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.llm.batches import slices

BLANK = "▁"
#: Stands for a literal U+2581 in a text; half a surrogate pair is in no valid text.
_LITERAL = "\udc81"
_WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A character that no piece holds costs this much more than the worst piece.
_UNKNOWN_COST = 10.0
#: Words that a task remembers at most before it starts anew.
_REMEMBERED = 500_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id, and the sorted keys by which substrings find them."""

    pieces: tuple[str, ...]
    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    longest: int
    byte_ids: tuple[int, ...]
    unknown: int
    unknown_score: float
    merges: bool


def _prefix_hashes(chars: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row of code points."""
    out = np.zeros((len(chars), chars.shape[1] + 1), np.uint64)
    for i in range(chars.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + chars[:, i] + np.uint64(1)
    return out


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _BASE, np.uint64)]),
                      dtype=np.uint64)


def _code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    flat = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(flat, np.uint32).reshape(len(words), -1).astype(np.uint64)


def make_vocabulary(pieces: Iterable[tuple[str, float, str]], merges: bool) -> Vocabulary:
    """Vocabulary of (piece, score, kind) in the order of ids.

    Kinds: ``normal`` pieces match text, ``byte`` pieces spell the bytes of
    other characters, ``unknown`` stands for them where there are none, and
    ``control`` pieces match nothing. ``merges``: scores rank the merges of a
    BPE model; else they are a unigram model's log probabilities.
    """
    pieces = list(pieces)
    normal = [(i, p, s) for i, (p, s, k) in enumerate(pieces) if k == "normal" and p]
    if any(BLANK in p.lstrip(BLANK) for _, p, _ in normal):
        raise ValueError("a piece runs over the end of a word")
    by_byte = {int(p[3:5], 16): i for i, (p, _, k) in enumerate(pieces) if k == "byte"}
    keys = np.array([_prefix_hashes(_code_points([p]))[0, -1] for _, p, _ in normal], np.uint64)
    order = np.argsort(keys)
    return Vocabulary(
        pieces=tuple(p for p, _, _ in pieces), keys=keys[order],
        ids=np.array([i for i, _, _ in normal], np.int32)[order],
        scores=np.array([s for _, _, s in normal], np.float64)[order],
        longest=max(len(p) for _, p, _ in normal),
        byte_ids=tuple(by_byte[b] for b in range(256)) if len(by_byte) == 256 else (),
        unknown=next((i for i, (_, _, k) in enumerate(pieces) if k == "unknown"), -1),
        unknown_score=min(s for _, _, s in normal) - _UNKNOWN_COST, merges=merges)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file. The file is read where this is called.

    Texts are encoded as they are, so models that rewrite them first are refused.
    """
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    p = SentencePieceProcessor(model_file=path)
    model = sentencepiece_model_pb2.ModelProto.FromString(p.serialized_model_proto())
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path} normalises texts, which is not supported")
    kind = lambda i: ("byte" if p.is_byte(i) else "unknown" if p.is_unknown(i)
                      else "control" if p.is_control(i) or p.is_unused(i) else "normal")
    return make_vocabulary(
        ((p.id_to_piece(i), p.get_score(i), kind(i)) for i in range(p.get_piece_size())),
        merges=model.trainer_spec.model_type == model.trainer_spec.BPE)


def _probe(keys: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces with these keys stand in the sorted table, and whether there are any."""
    at = np.minimum(np.searchsorted(v.keys, keys), len(v.keys) - 1)
    return at, v.keys[at] == keys


def _merge(words: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """As ``_best_path``, by merging the neighbours whose joint piece ranks best.

    Each row of ``cuts`` holds the bounds of a word's symbols; all equal pairs
    of a word merge in one step, from the left.
    """
    chars = _code_points(words)
    n, length = chars.shape
    hashes, powers = _prefix_hashes(chars), _powers(length)
    cuts = np.tile(np.arange(length + 1), (n, 1))
    active = np.arange(n)
    while len(active) and cuts.shape[1] > 2:
        own = cuts[active]
        row = active[:, None]
        a, b, c = own[:, :-2], own[:, 1:-1], own[:, 2:]
        at, known = _probe(hashes[row, c] - hashes[row, a] * powers[c - a], v)
        score = np.where(known & (b < c) & (c - a <= v.longest), v.scores[at], -np.inf)
        top = score.max(1)
        same = (score == top[:, None]) & np.isfinite(score)
        place = np.arange(same.shape[1])
        run = place - np.maximum.accumulate(np.where(same, -1, place), axis=1)
        own[:, 1:-1][same & (run % 2 == 1)] = length
        own.sort(axis=1)
        cuts[active] = own
        active = active[np.isfinite(top)]
    a, b = cuts[:, :-1], cuts[:, 1:]
    row, k = np.nonzero(a < b)
    a, b = a[row, k], b[row, k]
    at, known = _probe(hashes[row, b] - hashes[row, a] * powers[b - a], v)
    ids = np.where(known, v.ids[at], -1 - chars[row, a].astype(np.int64))
    return ids[::-1], row[::-1]


def _best_path(words: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words of one length, last piece first, and each id's word.

    Characters without a piece come out as -1 minus their code point.
    """
    chars = _code_points(words)
    n, length = chars.shape
    hashes, powers = _prefix_hashes(chars), _powers(min(length, v.longest))
    best = np.full((n, length + 1), -np.inf)
    best[:, 0] = 0
    piece = np.zeros((n, length + 1), np.int64)
    back = np.zeros((n, length + 1), np.int32)
    for end in range(1, length + 1):
        reach = np.arange(min(end, v.longest), 0, -1)  # longest first: it wins ties
        starts = end - reach
        keys = hashes[:, end, None] - hashes[:, starts] * powers[reach]
        at, known = _probe(keys, v)
        ids = np.where(known, v.ids[at], -1 - chars[:, end - 1, None].astype(np.int64))
        cost = np.where(known, v.scores[at], -np.inf)
        cost[:, -1] = np.where(known[:, -1], cost[:, -1], v.unknown_score)
        total = best[:, starts] + cost
        pick = total.argmax(1)
        row = np.arange(n)
        best[:, end], piece[:, end], back[:, end] = total[row, pick], ids[row, pick], starts[pick]
    at, row, found = np.full(n, length), np.arange(n), []
    while len(row):
        found.append((piece[row, at], row))
        at = back[row, at]
        row, at = row[at > 0], at[at > 0]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _spell(code: int, v: Vocabulary) -> list[int]:
    """Ids of a character without a piece."""
    char = BLANK if chr(code) == _LITERAL else chr(code)
    return [v.byte_ids[b] for b in char.encode()] if v.byte_ids else [v.unknown]


class Encoder:
    """Encodes texts and remembers the words that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.v = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.at: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Append the ids of new words, which have the next places in ``at``."""
        by_length: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            by_length.setdefault(len(w), []).append(i)
        segment = _merge if self.v.merges else _best_path
        ids, owner, order = [], [], []
        for length, group in by_length.items():
            step = max(1, 400_000 // length)
            for i in range(0, len(group), step):
                part = np.array(group[i:i + step])
                found, row = segment([words[k] for k in part], self.v)
                ids.append(found)
                owner.append(part[row])
                order.append(-np.arange(len(found)))
        ids, owner, order = map(np.concatenate, (ids, owner, order))
        ids = ids[np.lexsort((order, owner))]
        owner = np.sort(owner)
        if (odd := np.flatnonzero(ids < 0)).size:
            spelled = [_spell(-1 - int(c), self.v) for c in ids[odd]]
            times = np.ones(len(ids), np.int64)
            times[odd] = [len(s) for s in spelled]
            first = (np.cumsum(times) - times)[odd]
            ids, owner = np.repeat(ids, times), np.repeat(owner, times)
            ids[np.concatenate([f + np.arange(len(s)) for f, s in zip(first, spelled)])] = \
                np.concatenate(spelled)
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.sizes = np.concatenate([self.sizes, np.bincount(owner, minlength=len(words))])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        if len(self.at) > _REMEMBERED:
            self._forget()
        words: list[str] = []
        counts = []
        for text in texts:
            if text:
                text = BLANK + text.replace(BLANK, _LITERAL).replace(" ", BLANK)
            found = _WORD.findall(text)
            words += found
            counts.append(len(found))
        known = len(self.at)
        at = self.at
        where = np.array([at.setdefault(w, len(at)) for w in words], np.int64)
        if len(at) > known:
            self._learn(list(at)[known:])
        size = self.sizes[where]
        first = (np.cumsum(self.sizes) - self.sizes)[where]
        begin = np.cumsum(size) - size
        ids = self.ids[np.arange(size.sum()) + np.repeat(first - begin, size)]
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *counts])]
        return ids, np.diff(ends)


def decode(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text of ids; the exact inverse of encoding where the vocabulary spells bytes."""
    return _decoder(vocabulary)(ids)


def _decoder(v: Vocabulary):
    spelled = {i: bytes([b]) for b, i in enumerate(v.byte_ids)}
    raw = [spelled.get(i, p.replace(BLANK, " ").encode()) for i, p in enumerate(v.pieces)]

    def run(ids: Iterable[int]) -> str:
        return b"".join([raw[i] for i in ids]).decode("utf-8", "replace")[1:]

    return run


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Each document's ids.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id,
    ids (null for a null text, none for an empty one) and n_tokens (then 0).
    Texts are encoded whole and in full; repeated rows give repeated results.
    With ``verify``, the ids are decoded again, and ``restored`` tells whether
    that gave exactly the text (null for a null text).
    """
    kind = StructType.fromDDL("doc_id bigint, ids array<int>, n_tokens int"
                              + (", restored boolean" if verify else ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, encoder = to_arrow_schema(kind), Encoder(vocabulary)
        text_of = _decoder(vocabulary)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                ids, sizes = encoder.encode([t or "" for t in texts[a:b]])
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                missing = pa.array([t is None for t in texts[a:b]])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=missing)
                columns = [batch.column("doc_id").slice(a, b - a),
                           lists.cast(arrow.field("ids").type), pa.array(sizes.astype(np.int32))]
                if verify:
                    columns.append(pa.array(
                        [None if t is None else text_of(ids[i:j].tolist()) == t
                         for t, i, j in zip(texts[a:b], ends[:-1], ends[1:], strict=True)],
                        pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, kind)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts of encoded documents: doc_id and text, null where ids is null."""
    kind = StructType.fromDDL("doc_id bigint, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, text_of = to_arrow_schema(kind), _decoder(vocabulary)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.array([None if x is None else text_of(x)
                               for x in part.column("ids").to_pylist()], pa.string())],
                    schema=arrow)

    return encoded.select("doc_id", "ids").mapInArrow(run, kind)
