"""Fingerprints of texts that tell how much two of them share.

A fingerprint keeps every word shingle whose hash lies below a fixed fraction
of all hashes. It therefore grows with the text, fingerprints of parts unite
to that of the whole, and even a short text's share in a very long one can be
estimated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a shingle.
WORDS = 5
#: Share of all shingles that a fingerprint keeps; with fewer, short texts are estimated badly.
FRACTION = 3 / 4

_BLANKS = r"[\x20\x09-\x0D]+"


def add_sketch(df: DataFrame, text: str, sketch: str = "sketch",
               fraction: float = FRACTION) -> DataFrame:
    """Add the sorted hashes that a fingerprint of column ``text`` keeps.

    Shingles are ``WORDS`` words in lower case; a shorter text is one shingle.
    If no hash lies below the bound, the lowest one is kept, so that only
    texts without words (null and empty ones too) have an empty sketch.
    """
    words, hashes = f"{sketch}_words", f"{sketch}_hashes"
    limit = int(fraction * 2 ** 64) - 2 ** 63
    n = F.size(words)
    shingle = lambda i: F.xxhash64(*(F.get(F.col(words), i + k) for k in range(WORDS)))
    kept = F.filter(hashes, lambda h: h < limit)
    # Three steps: an expression that a lambda uses would be evaluated anew for each element.
    return (df
            .withColumn(words, F.transform(
                F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _BLANKS), lambda w: w != ""),
                lambda w: F.xxhash64(w)))
            .withColumn(hashes, F.when(n >= WORDS, F.transform(F.sequence(F.lit(0), n - WORDS),
                                                               shingle))
                        .when(n > 0, F.array(F.xxhash64(words)))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn(sketch, F.array_sort(F.array_distinct(
                F.when(F.exists(hashes, lambda h: h < limit), kept)
                .when(F.size(hashes) > 0, F.array(F.array_min(hashes)))
                .otherwise(F.col(hashes)))))
            .drop(words, hashes))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal."""
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), " ")


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts taken together."""
    both = F.array_sort(F.array_union(a, b))
    limit = int(fraction * 2 ** 64) - 2 ** 63
    return F.when(F.exists(both, lambda h: h < limit), F.filter(both, lambda h: h < limit)) \
        .otherwise(F.slice(both, 1, 1))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of all shingles of two texts that both have; 1 if neither has any."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, 1.0).otherwise(common / every)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` also has; 1 if it has none."""
    return F.when(F.size(part) == 0, 1.0).otherwise(
        F.size(F.array_intersect(part, whole)) / F.size(part))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, sketch and fingerprint of each document's whole text; other columns are ignored."""
    return (add_sketch(docs.select("doc_id", "text"), "text")
            .select("doc_id", "sketch", fingerprint(F.col("sketch")).alias("fingerprint")))
