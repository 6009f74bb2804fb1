"""Find paragraphs and passages that several documents repeat.

Paragraphs (lines) are near-copies when they share most of their word
shingles. MinHash bands, tuned for high recall, bring candidates together, the
exact Jaccard similarity decides, and each connected group keeps its first
paragraph. A passage copied into the middle of another paragraph is found word
by word: each window of ``MIN_WORDS`` words that an earlier document also has
is repeated, and neighbouring windows make up one run. Most windows are
compared together, in stretches whose bounds follow from the words alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.llm.batches import slices
from killboard.llm.set_links import Pieces, cut_texts, join_sets, mix
from killboard.session import scratch_dir

#: Words from which a paragraph or a run counts; shorter repeats are common phrases.
MIN_WORDS = 35
_LINE = re.compile(r"[^\n]+")
_MARKS = b".,;:!?\"'()[]"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def tune_bands(similarity: float, recall: float, rows: int = 4) -> int:
    """How many bands of ``rows`` minima find a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))


def min_hash_keys(sets: list[np.ndarray], bands: int, rows: int = 4) -> list[np.ndarray]:
    """Each set's keys, one for each band: its number and the set's minima under its hash functions.

    All sets are hashed together, since most paragraphs are short.
    """
    hashes, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    salts = mix(np.arange(1, bands * rows + 1, dtype=np.uint64))
    least = np.stack([np.minimum.reduceat((hashes ^ salt) * (salt | np.uint64(1)), first)
                      for salt in salts]).reshape(bands, rows, len(sets))
    out = np.arange(bands, dtype=np.uint64)[:, None]
    for i in range(rows):
        out = mix(out * np.uint64(31) + least[:, i])
    return list(np.ascontiguousarray(out.T))


def _paragraphs(text: str, min_words: int):
    for m in _LINE.finditer(text):
        words = m.group().lower().encode("utf-8", "surrogatepass").split()
        if len(words) >= min_words:
            yield m.start(), m.end(), words


def repeated_paragraphs(docs: DataFrame, percent: int = 80, recall: float = 0.995,
                        min_words: int = MIN_WORDS) -> DataFrame:
    """Paragraphs that near-copy an earlier one: doc_id, start, end, words, first_doc_id."""
    spark = docs.sparkSession
    keys = partial(min_hash_keys, bands=tune_bands(percent / 100, recall))
    pieces = Pieces(partial(_paragraphs, min_words=min_words), keys, 5, percent)
    at = scratch_dir(spark, "paragraphs")
    cut_texts(docs, pieces).write.parquet(f"{at}/units")
    units = spark.read.parquet(f"{at}/units")
    named = (units.select("doc_id", "start", "end", "words", "set_id")
             .join(join_sets(docs, units, pieces), "set_id", "left")
             .withColumn("cluster", F.coalesce("component", "set_id")))
    first = (named.groupBy("cluster").agg(F.min(F.struct("doc_id", "start")).alias("first"),
                                          F.count("*").alias("n")).where("n > 1"))
    return (named.join(first, "cluster")
            .where(F.struct("doc_id", "start") != F.col("first"))
            .select("doc_id", "start", "end", "words", F.col("first.doc_id").alias("first_doc_id")))


class _PlainWords(dict):
    """Hashes of words without the marks around them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word.strip(_MARKS) or word)
        return h


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive hashes; windows grow by doubling."""
    n = len(hashes) - size + 1
    if n < 1:
        return hashes[:0]
    out, done = np.zeros(n, np.uint64), 0
    part, width, base = hashes, 1, 0x9E3779B97F4A7C15
    while done < size:
        if size & width:
            out = out * np.uint64(base) + part[done:done + n]
            done += width
        if done < size:
            part = part[:-width] * np.uint64(base) + part[width:]
            width, base = 2 * width, base * base % 2 ** 64
    return mix(out)


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:])


def _word_bounds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts and ends, in code points."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.concatenate([[True], (code == 32) | ((code >= 9) & (code <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[::2], edges[1::2]


def _from_texts(docs: DataFrame, min_words: int, rows: Callable[..., tuple[np.ndarray, ...]],
                schema: str) -> DataFrame:
    """Columns that ``rows`` makes of each text of ``min_words`` words or more.

    It gets the text, the hashes of its words and the values of any columns
    after doc_id and text.
    """
    kind = StructType.fromDDL(f"doc_id bigint, {schema}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, words = to_arrow_schema(kind), _PlainWords()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                ids, *more = (c.slice(a, b - a).to_pylist()
                              for n, c in zip(batch.schema.names, batch.columns) if n != "text")
                parts = []
                for doc, text, *values in zip(ids, texts[a:b], *more, strict=True):
                    own = (text or "").lower().encode("utf-8", "surrogatepass").split()
                    if len(own) < min_words:
                        continue
                    h = np.fromiter(map(words.__getitem__, own), np.uint64, len(own))
                    columns = rows(text, h, *values)
                    parts.append((np.full(len(columns[0]), doc), *columns))
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c), f.type)
                         for c, f in zip(zip(*parts), arrow, strict=True)], schema=arrow)

    return docs.where("doc_id is not null").mapInArrow(run, kind)


def _cut_stretches(text: str, h: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """A text's windows, in stretches of neighbours that have the same phrase.

    A window's phrase is the one with the least hash of all in the window, so
    copies of a passage are cut alike, but for the stretches at its ends.
    """
    phrase = (min_words + 3) // 4
    phrases = least_in_windows(hash_windows(h, phrase), min_words - phrase + 1)
    place = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
    n = np.diff(np.append(place, len(phrases)))
    power = np.cumprod(np.full(n.max(), _ODD))[np.arange(len(phrases)) - np.repeat(place, n)]
    digest = mix(np.add.reduceat(hash_windows(h, min_words) * power, place) + n.astype(np.uint64))
    starts, ends = _word_bounds(text)
    return (place, n, starts[place], ends[place + n + min_words - 2],
            phrases[place].view(np.int64), digest.view(np.int64))


def _list_windows(text: str, h: np.ndarray, digests: list[int], min_words: int
                  ) -> tuple[np.ndarray, ...]:
    """The single windows of those of a text's stretches that have these digests."""
    _, n, _, _, _, digest = _cut_stretches(text, h, min_words)
    place = np.flatnonzero(np.repeat(np.isin(digest, digests), n))
    starts, ends = _word_bounds(text)
    return (place, np.ones_like(place), starts[place], ends[place + min_words - 1],
            hash_windows(h, min_words)[place].view(np.int64))


def _known_before(rows: DataFrame, first: DataFrame) -> DataFrame:
    """Rows whose digest an earlier document has, with the place there."""
    return (rows.join(first.where("first.doc_id < last").select("digest", "first"), "digest")
            .where("doc_id > first.doc_id")
            .select("doc_id", F.col("first.doc_id").alias("first_doc_id"),
                    (F.col("place") - F.col("first.place")).alias("shift"),
                    "place", "n", "start", "end"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of words known from earlier documents: the columns of ``repeated_paragraphs``.

    Case, blanks and marks around words don't count. ``first_doc_id`` has the
    whole run in one piece. Where no earlier document has all of a passage,
    each part has a run of its own, and these may overlap.

    Whole stretches of windows are compared first. That settles all but those
    in the first document that has a stretch. Their windows are compared one by
    one if another document is the first to have a stretch of the same phrase.
    """
    at, spark = scratch_dir(docs.sparkSession, "runs"), docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    texts = docs.select("doc_id", "text")
    stretches = stored(_from_texts(
        texts, min_words, partial(_cut_stretches, min_words=min_words),
        "place int, n int, start int, end int, phrase bigint, digest bigint"), "stretches")
    first = stored(stretches.groupBy("phrase", "digest")
                   .agg(F.min(F.struct("doc_id", "place")).alias("first"),
                        F.max("doc_id").alias("last")), "first")
    several = (first.groupBy("phrase").agg(F.min("first.doc_id").alias("low"),
                                           F.max("first.doc_id").alias("high"))
               .where("low < high").select("phrase"))
    unsettled = (first.join(several, "phrase", "left_semi").groupBy("first.doc_id")
                 .agg(F.collect_list("digest").alias("digests")))
    windows = stored(_from_texts(
        texts.join(unsettled, "doc_id"), min_words, partial(_list_windows, min_words=min_words),
        "place int, n int, start int, end int, digest bigint"), "windows")
    first_window = windows.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                                 F.max("doc_id").alias("last"))
    known = _known_before(stretches, first).union(_known_before(windows, first_window))
    same = ["doc_id", "first_doc_id", "shift"]
    order = Window.partitionBy(*same).orderBy("place")
    reached = F.max(F.col("place") + F.col("n")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (known.withColumn("new", F.coalesce(F.col("place") > reached, F.lit(True)).cast("int"))
            .withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*same, "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 (F.max(F.col("place") + F.col("n")) - F.min("place") + min_words - 1)
                 .cast("int").alias("words"))
            .select("doc_id", "start", "end", "words", "first_doc_id"))


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All passages to remove so that each stays in one document only.

    ``docs`` needs doc_id and text; other columns are ignored, as are rows
    with a null doc_id. Returns doc_id, start, end (code points), words,
    first_doc_id (the first document that has the passage) and kind:
    ``paragraph`` for near-copied lines and ``run`` for passages copied word by
    word. Passages may overlap. Null and empty texts hold none.
    """
    return (repeated_paragraphs(docs, min_words=min_words).withColumn("kind", F.lit("paragraph"))
            .unionByName(repeated_runs(docs, min_words).withColumn("kind", F.lit("run"))))


def remove_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the passages that ``find_repeats`` lists."""
    spans = repeats.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    # Each step keeps the text between the furthest end so far and the next start.
    cut = F.aggregate(
        "cut.spans", F.struct(F.lit("").alias("kept"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.concat(done["kept"], F.col("doc.text").substr(
                done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))).alias("kept"),
            F.greatest(done["at"], s["end"]).alias("at")),
        lambda done: F.concat(done["kept"], F.col("doc.text").substr(
            done["at"] + 1, F.length("doc.text"))))
    text = F.when(F.col("cut.spans").isNull(), F.col("doc.text")).otherwise(cut)
    return (docs.alias("doc").join(spans.alias("cut"), F.col("doc.doc_id") == F.col("cut.doc_id"),
                                   "left")
            .select(*(text.alias(c) if c == "text" else F.col(f"doc.{c}") for c in docs.columns)))
