"""Find and cut passages of benchmark items in a corpus.

Each shard of documents, as much text as a task works on at a time, gets a
phrase index of its words. The windows of all items are searched in it, their
occurrences are located, and the words they cover are merged into spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.llm.batches import slices
from killboard.llm.phrase_index import PhraseIndex
from killboard.llm.repeated_passages import remove_repeats
from killboard.llm.set_links import mix

#: Words in a window; an item of fewer words is one window.
WINDOW = 10
#: Bytes of item texts that are searched for at once; more items take further passes.
ITEM_BYTES = 8_000_000

_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2 ** 64)
_ODD = np.uint64(0xD6E8FEB86659FD93)

# Bytes of words: digits, letters in lower case and all parts of characters beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_VALUES = mix((_LOWER.astype(np.uint64) + np.uint64(1)) * _ODD)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words:
    """Finds the words in joined UTF-8 texts and hashes them in lower case."""

    def __init__(self) -> None:
        self.up = self.back = np.zeros(0, np.uint64)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Bytes of the texts, where texts start, where words start and end, and words' hashes."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        text = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[text[0]:text[-1]]
        text = text - text[0]
        n = len(data)
        if n >= len(self.up):
            self.up, self.back = _powers(_BASE, n + n // 4 + 1), _powers(_BACK, n + n // 4 + 1)
        inside = _IN_WORD[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        ends = np.append(inside, False)
        ends[:-1] &= ~np.append(inside[1:], False)
        cut = text[1:-1]
        cut = cut[(cut > 0) & (cut < n)]
        begins[cut] |= inside[cut]
        ends[cut - 1] |= inside[cut - 1]
        start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * self.up[:n], out=total[1:])
        return data, text, start, end, mix((total[end] - total[start]) * self.back[start])


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of items.

    Window ``i`` is the ``length[i]`` codes from ``start[i]`` on; code 2 + k is
    the word with the k-th hash in ``words``. The items that have it are the
    ``item`` from ``owners[i]`` to ``owners[i + 1]``, numbers into ``ids``.
    """

    words: np.ndarray
    codes: np.ndarray
    start: np.ndarray
    length: np.ndarray
    owners: np.ndarray
    item: np.ndarray
    ids: list[str]


def item_phrases(ids: list, texts: list[str | None], window: int = WINDOW) -> Phrases:
    """All windows of the items' words."""
    _, text, start, _, hashes = Words()(pa.array(texts, pa.large_string()))
    words, codes = np.unique(hashes, return_inverse=True)
    first = np.searchsorted(start, text)
    count = np.diff(first)
    windows = np.where(count > 0, np.maximum(count - window, 0) + 1, 0)
    item = np.repeat(np.arange(len(texts)), windows)
    at = first[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
    length = np.minimum(window, count)[item]
    reach = np.arange(window)
    shown = np.append(codes, 0)[np.minimum(at[:, None] + reach, len(codes))] + 1
    shown[reach >= length[:, None]] = 0
    _, one, same = np.unique(shown, axis=0, return_index=True, return_inverse=True)
    names = sorted({str(i) for i in ids if i is not None})
    number = {name: k for k, name in enumerate(names)}
    named = np.array([number.get(str(i), -1) if i is not None else -1 for i in ids], np.int64)
    owner = np.unique(np.stack([same.ravel(), named[item]], axis=1), axis=0)
    owner = owner[owner[:, 1] >= 0]
    return Phrases(words, codes + 2, at[one], length[one],
                   np.searchsorted(owner[:, 0], np.arange(len(one) + 1)), owner[:, 1], names)


def _known_codes(hashes: np.ndarray, words: np.ndarray, text_of: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a shard's words and their numbers, with one 1 where items have no such word.

    No window reaches over a 1, nor from one text to the next.
    """
    near = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    code = np.where(words[near] == hashes, near + 2, 1)
    kept = np.flatnonzero((code > 1) | np.append(True, code[:-1] > 1))
    breaks = np.flatnonzero(text_of[kept][1:] != text_of[kept][:-1]) + 1
    return np.insert(code[kept], breaks, 1), np.insert(kept, breaks, -1)


def _find(phrases: Phrases, hashes: np.ndarray, text_of: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """How many windows begin less end at each word, and the pairs (text, item) found."""
    change = np.zeros(len(hashes) + 1, np.int64)
    pairs = [np.zeros((0, 2), np.int64)]
    if len(hashes) and len(phrases.words):
        codes, word = _known_codes(hashes, phrases.words, text_of)
        index = PhraseIndex(codes)
        for n in np.unique(phrases.length):
            some = np.flatnonzero(phrases.length == n)
            phrase, place = index.search(phrases.codes, phrases.start[some], n)
            phrase, place = some[phrase], word[place]
            np.add.at(change, place, 1)
            np.add.at(change, place + n, -1)
            found = np.unique(np.stack([text_of[place], phrase], axis=1), axis=0)
            count = phrases.owners[found[:, 1] + 1] - phrases.owners[found[:, 1]]
            first = phrases.owners[found[:, 1]] - np.cumsum(count) + count
            owner = phrases.item[np.repeat(first, count) + np.arange(count.sum())]
            pairs.append(np.stack([np.repeat(found[:, 0], count), owner], axis=1))
    return change, np.unique(np.concatenate(pairs), axis=0)


_SPANS = "array<struct<word:int,words:int,start:int,end:int>>"


def _search(docs: DataFrame, phrases, last: bool) -> DataFrame:
    """Add the spans and items of one block of phrases to those found before."""
    columns = f"doc_id bigint, n_words bigint, spans {_SPANS}, items array<string>"
    kind = StructType.fromDDL(columns if last else f"{columns}, text string")

    def shard(find: Words, part: pa.RecordBatch) -> pa.RecordBatch:
        data, text, start, end, hashes = find(part.column("text"))
        first = np.searchsorted(start, text)
        text_of = np.repeat(np.arange(len(text) - 1), np.diff(first))
        change, pairs = _find(phrases.value, hashes, text_of)
        spans, items = part.column("spans").to_pylist(), part.column("items").to_pylist()
        for i, before in enumerate(spans):
            for s in before:
                change[first[i] + s["word"]] += 1
                change[first[i] + s["word"] + s["words"]] -= 1
        hit = np.cumsum(change[:-1]) > 0
        other = np.append(True, text_of[1:] != text_of[:-1])[:len(hit)]
        begin = np.flatnonzero(hit & (other | ~np.append(False, hit[:-1])[:len(hit)]))
        stop = np.flatnonzero(hit & np.append(other[1:] | ~hit[1:], True)[:len(hit)]) + 1
        for i in np.unique(text_of[begin]):
            spans[i] = []
        if len(begin):
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            of = text_of[begin]
            base = chars[text[of]]
            for i, *values in zip(of.tolist(), (begin - first[of]).tolist(),
                                  (stop - begin).tolist(), (chars[start[begin]] - base).tolist(),
                                  (chars[end[stop - 1]] - base).tolist(), strict=True):
                spans[i].append(dict(zip(("word", "words", "start", "end"), values, strict=True)))
        for i, item in pairs.tolist():
            items[i].append(phrases.value.ids[item])
        for i in np.unique(pairs[:, 0]):
            items[i] = sorted(set(items[i]))
        out = {"doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(first)),
               "spans": spans, "items": items, "text": part.column("text")}
        return pa.RecordBatch.from_arrays(
            [out[f.name] if isinstance(out[f.name], pa.Array) else pa.array(out[f.name], f.type)
             for f in to_arrow_schema(kind)], schema=to_arrow_schema(kind))

    def run(batches):
        find = Words()
        for batch in batches:
            for a, b in slices(batch.column("text").to_pylist()):
                yield shard(find, batch.slice(a, b - a))

    return docs.mapInArrow(run, kind)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                       item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Which words of each document stand in passages of benchmark items.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored. Words are runs of digits, letters and characters beyond
    ASCII; the case of A to Z doesn't count. ``window`` consecutive words of an
    item, or all words of a shorter one, make a match.

    Returns for each row of ``docs`` doc_id, n_words, spans (merged: first word
    and number of words, first and end code point) and items (ids with a
    match as strings, each once, in order). Null and empty texts have no
    words. Items without words match nothing; those without an id mark words
    but aren't listed; rows with the same id are one item.

    Items are dealt to blocks of about ``item_bytes``, whose phrases every
    task gets. Each block takes a pass over the texts, all in one job.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // item_bytes + 1
    found = docs.select(F.col("doc_id").cast("bigint"), "text",
                        F.array().cast(_SPANS).alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) \
            .select("item_id", "text").collect()
        phrases = item_phrases([r.item_id for r in rows], [r.text for r in rows], window)
        found = _search(found, spark.sparkContext.broadcast(phrases), block == blocks - 1)
    return found


def remove_contamination(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the spans that ``find_contamination`` has found in them."""
    spans = found.select("doc_id", F.explode("spans").alias("s"))
    return remove_repeats(docs, spans.select("doc_id", "s.start", "s.end"))
