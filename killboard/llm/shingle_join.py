"""Group near-copies of documents by exact Jaccard similarity of their shingles.

Candidates come from PartEnum signatures. Sets of similar size whose
similarity reaches the threshold differ in a bounded number of elements. If
the domain of hashes is partitioned into more parts than that, some parts are
equal in both, so enumerating the subsets of parts yields a common signature.
"""

from __future__ import annotations

import math
from functools import cache, partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killboard.llm.set_links import Pieces, cut_texts, join_sets, mix
from killboard.session import scratch_dir

#: Up to this many differing elements, signatures take two parts each, else one.
_FEW = 6


def _bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """Size bands that a set belongs to: number, smallest and largest size.

    A band spans the square of the sizes' largest ratio. A set that may be
    linked to larger ones of the next band belongs to that band too.
    """
    band, low = 0, 1
    while True:
        high = max(low + 1, -(-low * 10_000 // percent ** 2))
        if size < high:
            break
        band, low = band + 1, high
    out = [(band, low, high - 1)]
    if 100 * size >= percent * high:
        out.append((band + 1, high, max(high + 1, -(-high * 10_000 // percent ** 2)) - 1))
    return out


@cache
def _partition(smallest: int, largest: int, percent: int) -> tuple[int, int, int]:
    """For linked sets of these sizes: most elements that differ, parts, parts per signature.

    There are so many parts that a set of the smallest size should leave fewer
    of them empty than are sure to agree.
    """
    differ = (100 - percent) * 2 * largest // (100 + percent)
    together = 2 if 0 < differ <= _FEW else 1
    parts = differ + together
    while differ > _FEW and parts * math.exp(-smallest / parts) > 0.7 * (parts - differ):
        parts += 1
    return differ, parts, together


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set; any two sets that are similar enough share one.

    Signatures of empty parts would be common to strangers and are left out.
    Only sets with as many empty parts as are sure to agree could then miss a
    partner, which is in the same position; these get another partition too.
    """
    out = []
    for band, low, largest in _bands(len(hashes), percent):
        differ, parts, together = _partition(-(-low * percent // 100), largest, percent)
        h, turn = hashes, 0
        while True:
            bounds = (np.arange(parts, dtype=np.float64) * (2.0 ** 64 / parts)).astype(np.uint64)
            first = np.searchsorted(h, bounds)
            size = np.diff(np.append(first, len(h)))
            full = np.flatnonzero(size)
            part = np.zeros(parts, np.uint64)
            part[full] = np.add.reduceat(mix(h + np.uint64(1)), first[full])
            tag = np.uint64(band * 64 + turn)
            place = np.arange(parts, dtype=np.uint64)
            part = mix(part + (place << np.uint64(16)) + tag)
            if together == 1:
                out.append(part[full])
            else:
                pairs = np.array([p for p in combinations(range(parts), 2) if size[list(p)].any()])
                out.append(mix(part[pairs[:, 0]] * np.uint64(3) + part[pairs[:, 1]]))
            if parts - len(full) < parts - differ:
                break
            turn += 1
            h = np.sort(mix(hashes + np.uint64(turn)))
    return np.concatenate(out)


def _signatures_of_each(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    return [signatures(h, percent) for h in sets]


def _whole(text: str):
    """A text as one piece: its words between ASCII blanks, with A-Z in lower case."""
    return [(0, len(text), text.encode("utf-8", "surrogatepass").lower().split())]


def group_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near-copies.

    ``docs`` needs doc_id and text; other columns are ignored, as are rows
    with a null doc_id. Documents are linked when the Jaccard similarity of
    their sets of word shingles is ``percent`` or more; a text with fewer
    words than a shingle is one shingle. Returns doc_id, n_shingles (the set's
    size) and component_id, the smallest doc_id reachable by links. Null texts
    and texts without words have no shingles and are linked with nothing.
    """
    spark = docs.sparkSession
    pieces = Pieces(_whole, partial(_signatures_of_each, percent=percent), shingle, percent)
    at = scratch_dir(spark, "near-copies")
    cut_texts(docs, pieces).write.parquet(f"{at}/units")
    units = spark.read.parquet(f"{at}/units")
    first = units.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    linked = join_sets(docs, units, pieces).join(first, "set_id")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    named = linked.join(lowest, "component").select("set_id", "lowest")
    return (units.select("doc_id", "set_id", F.col("size").cast("bigint").alias("n_shingles"))
            .join(first.join(named, "set_id", "left"), "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("lowest", "first", "doc_id").alias("component_id")))
