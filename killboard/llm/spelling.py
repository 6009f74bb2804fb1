"""Group the spelling variants of a corpus's words.

Two words are near when one code point is inserted, deleted or replaced. A
permuterm index finds all such pairs without comparing words: each word, with
a mark at its end, is turned so that any of its code points comes last. Words
that differ in that one only then have the same prefix, which is also a whole
rotation of the word that lacks it.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.llm.batches import slices
from killboard.session import scratch_dir

#: Code points and occurrences from which a word counts.
LEAST_CHARS, LEAST_TIMES = 5, 3
#: A form must be this many times as frequent as its variant.
TIMES_AS_FREQUENT = 2
#: Distinct words that a task counts before it hands them on.
COUNTED = 150_000
#: Up to this many code points, a rotation is kept as text, beyond as a digest of its two parts.
LITERAL = 64

WORD = re.compile("[A-Za-zÀ-ÿ]+")
_MARK = "$"
_PRIME, _BASE = 2 ** 127 - 1, 0x9E3779B97F4A7C15F39CC0605CEDC835


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS,
                least_times: int = LEAST_TIMES) -> DataFrame:
    """Words of all texts with their number of occurrences: word, n."""
    kind = StructType.fromDDL("word string, n bigint")

    def run(batches):
        counts = Counter()

        def handed_on():
            found = [(w, n) for w, n in counts.items() if len(w) >= least_chars]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.string()),
                 pa.array([n for _, n in found], pa.int64())], schema=to_arrow_schema(kind))

        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                counts.update(WORD.findall(lower_ascii("\n".join(t for t in texts[a:b] if t))))
                if len(counts) > COUNTED:
                    yield handed_on()
        yield handed_on()

    return (docs.select("text").mapInArrow(run, kind).groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least_times))


def _long_keys(word: str):
    """Digests of the text before and after any place, and of the parts around any code point."""
    sums, powers = [0], [1]
    for c in word:
        sums.append((sums[-1] * _BASE + ord(c) + 1) % _PRIME)
        powers.append(powers[-1] * _BASE % _PRIME)

    def key(i: int, after: int) -> str:
        n = len(word) - after
        return f"{i}{_MARK}{n}{_MARK}{(sums[-1] - sums[after] * powers[n]) % _PRIME:x}{_MARK}{sums[i]:x}"
    return key


def rotations(word: str):
    """The prefixes that ``word`` may share with near words: (prefix, whole, first).

    ``whole`` marks full rotations, which words with one more code point have as
    prefixes. Within a run of equal code points, any of them may be the one
    that is too many; only the ``first`` then counts.
    """
    n = len(word)
    text = lambda i, after: word[after:] + _MARK + word[:i]
    whole = text if n <= LITERAL else _long_keys(word)
    part = text if n - 1 <= LITERAL else whole
    for i in range(n):
        yield part(i, i + 1), False, i == 0 or word[i - 1] != word[i]
    for i in range(n + 1):
        yield whole(i, i), True, True


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near ones, their number and the most frequent: id, n_near, near.

    ``words`` has id, word and n; ids must be in the order of the words. Words
    with the same prefix differ in one code point only, so a group is never
    larger than the alphabet. ``near`` is (-n, id), ties for the lowest id.
    """
    kind = StructType.fromDDL("prefix string, id bigint, n bigint, whole boolean, first boolean")

    def run(batches):
        arrow = to_arrow_schema(kind)
        for batch in batches:
            rows = []
            for word, i, n in zip(*(batch.column(c).to_pylist() for c in ("word", "id", "n")),
                                  strict=True):
                for prefix, whole, first in rotations(word):
                    rows.append((prefix, i, n, whole, first))
                    if len(rows) == 50_000:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow, strict=True)],
                            schema=arrow)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), arrow, strict=True)],
                    schema=arrow)

    groups = (words.mapInArrow(run, kind).groupBy("prefix")
              .agg(F.collect_list(F.struct("id", "n", "whole", "first")).alias("words"))
              .where(F.size("words") > 1))
    others = lambda w: F.filter("words", lambda o: (o["id"] != w["id"]) & (
        ~(w["whole"] | o["whole"]) | (w["first"] & o["first"])))
    found = groups.select(F.explode(F.transform("words", lambda w: F.struct(
        w["id"].alias("id"), F.transform(others(w), lambda o: F.struct(
            (-o["n"]).alias("minus_n"), o["id"].alias("id"))).alias("near")))).alias("w"))
    return (found.select("w.id", F.size("w.near").alias("n"), F.array_min("w.near").alias("near"))
            .where("n > 0").groupBy("id")
            .agg(F.sum("n").alias("n_near"), F.min("near").alias("near")))


def _follow(forms: DataFrame, at: str) -> DataFrame:
    """The last form that each word's forms lead to: id, root.

    Frequencies at least double with each step, so chains are short; each pass
    doubles the steps taken.
    """
    spark = forms.sparkSession
    roots, turn = forms.select("id", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        (roots.join(further, "root", "left")
         .select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
         .write.parquet(f"{at}/roots-{turn}"))
        stepped = spark.read.parquet(f"{at}/roots-{turn}")
        roots, turn = stepped.select("id", "root"), turn + 1
        if stepped.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, least_chars: int = LEAST_CHARS,
                    least_times: int = LEAST_TIMES) -> DataFrame:
    """Words of a corpus, each with the more frequent form that it is a variant of.

    ``docs`` needs text; other columns are ignored. Words are runs of Latin
    letters (A to Z in lower case, U+00C0 to U+00FF as they are) of
    ``least_chars`` code points or more that occur ``least_times`` or more. A
    word's form is the most frequent near word (ties: the first in code-point
    order) if that is at least twice as frequent as the word itself.

    Returns word, form (null if none), root (where forms lead to in the end, the
    word itself if it has none), n (occurrences), n_near (near words) and
    form_n (the form's n). Null and empty texts have no words.
    """
    spark = docs.sparkSession
    at = scratch_dir(spark, "spelling")
    (count_words(docs, least_chars, least_times).repartitionByRange("word")
     .sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id())
     .write.parquet(f"{at}/words"))
    words = spark.read.parquet(f"{at}/words")
    near_words(words).write.parquet(f"{at}/near")
    near = spark.read.parquet(f"{at}/near")
    best = -F.col("near.minus_n")
    forms = (words.select("id", "n").join(near, "id").where(best >= TIMES_AS_FREQUENT * F.col("n"))
             .select("id", F.col("near.id").alias("form"), best.alias("form_n")))
    forms.write.parquet(f"{at}/forms")
    forms = spark.read.parquet(f"{at}/forms")
    named = forms.join(_follow(forms, at), "id")
    for column in ("form", "root"):
        named = named.join(words.select(F.col("id").alias(column), F.col("word").alias(f"{column}_word")),
                           column)
    return (words.join(near.select("id", "n_near"), "id", "left")
            .join(named.select("id", "form_word", "root_word", "form_n"), "id", "left")
            .select("word", F.col("form_word").alias("form"),
                    F.coalesce("root_word", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
