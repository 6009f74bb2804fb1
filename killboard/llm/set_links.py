"""Exact Jaccard links between sets of word shingles, without comparing all pairs.

Callers say how a text is cut into pieces and which keys a piece's set gets:
sets that are similar enough must share a key. This module finds the sets that
do and links those whose similarity really reaches the threshold. Whatever
their size, groups that share a key cost few verified pairs:

1. Each set is compared with the lowest one of its group only.
2. Groups that these links have joined are done. In the others, members of
   different components are compared by their sketches. A sketch bounds the
   difference of two sets from below, so no link is lost. Of the pairs that
   may be links, only as many as could join all components leave the task. Each
   set takes part in its largest open group only; near-copies share many.
3. Few groups are still open then. Sets that may be linked to another component
   meet once more, with their elements, and are compared exactly.

All links are verified on the sets themselves, read again from the texts. No
step makes more rows than a group has members, for each block that it fills.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.llm.batches import slices
from killboard.llm.components import connected_components
from killboard.session import scratch_dir

#: Members of a group that are compared at once; larger groups are dealt out in blocks.
BLOCK, BLOCK_BYTES = 1_000, 32_000_000
#: About so many keys are gathered in a task; more are dealt out to further tasks.
TASK_KEYS = 500_000
_BITMAP_BITS = 1 << 24
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit hashes (the finaliser of MurmurHash3)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


class Shingler:
    """Hashes the distinct shingles of ``size`` words; fewer words make up one shingle."""

    def __init__(self, size: int) -> None:
        self.size, self.words = size, _WordHashes()

    def __call__(self, words: list[bytes]) -> np.ndarray:
        h = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        n = min(self.size, len(h))
        if not n:
            return h
        out = np.full(len(h) - n + 1, n, np.uint64)
        for i in range(n):
            out = (out * _ODD) + h[i:len(h) - n + 1 + i]
        return np.unique(mix(out))


@dataclass(frozen=True)
class Pieces:
    """How texts become sets.

    ``cut`` yields (start, end, words) for each piece of a text, ``keys``
    gives the keys of each of several sets, ``shingle`` is the number of words in a shingle, and
    two sets are linked if their Jaccard similarity is ``percent`` or more.
    """

    cut: Callable[[str], Iterable[tuple[int, int, list[bytes]]]]
    keys: Callable[[list[np.ndarray]], list[np.ndarray]]
    shingle: int
    percent: int


def _sketch(h: np.ndarray) -> bytes:
    """Parity of the hashes in each of 2 ** n places, at least twice as many as hashes.

    An element that only one of two sets has flips one bit, so their sketches
    differ in no more bits than the sets do in elements.
    """
    bits = max(64, 1 << int(2 * len(h) - 1).bit_length())
    odd = np.bincount((h & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _fold(sketch: bytes, width: int) -> np.ndarray:
    """A sketch as it would be with fewer places."""
    s = np.frombuffer(sketch, np.uint64)
    while len(s) > width:
        s = s[:len(s) // 2] ^ s[len(s) // 2:]
    return s


def cut_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """All pieces of all texts with their sets' digests, sizes, sketches and keys.

    Equal sets have the same ``set_id``, a 64-bit digest. A task gives keys
    and sketch only where it first meets a set, so many copies of a text add
    few keys. Pieces without words have size 0 and no ``set_id``.
    """
    kind = StructType.fromDDL("doc_id bigint, start int, end int, words int, size int, "
                              "set_id bigint, sketch binary, keys array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, shingles = to_arrow_schema(kind), Shingler(pieces.shingle)
        seen: set[int] = set()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                ids = batch.column("doc_id").slice(a, b - a).to_pylist()
                rows, new = [], {}
                for doc, text in zip(ids, texts[a:b], strict=True):
                    for start, end, words in pieces.cut(text or ""):
                        h = shingles(words)
                        if not len(h):
                            rows.append((doc, start, end, 0, 0, None))
                            continue
                        set_id = int(np.int64(xxhash.xxh3_64_intdigest(h.tobytes()) - (1 << 63)))
                        if set_id not in seen:
                            seen.add(set_id)
                            new[len(rows)] = h
                        rows.append((doc, start, end, len(words), len(h), set_id))
                if rows:
                    sketches, keys = [None] * len(rows), [None] * len(rows)
                    for i, k in zip(new, pieces.keys([*new.values()]) if new else (), strict=True):
                        sketches[i], keys[i] = _sketch(new[i]), k.view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type)
                         for c, f in zip([*zip(*rows), sketches, keys], arrow, strict=True)],
                        schema=arrow)

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, kind)


def _keys_by_task(units: DataFrame) -> DataFrame:
    """Each set's keys (set_id, key), in tasks of about ``TASK_KEYS`` keys.

    Tasks combine equal keys before they shuffle them. Most keys are unlike, so
    the memory for that follows the keys of a task, a few hundred for each text.
    """
    units = units.where("keys is not null").select("set_id", "keys")
    n_keys = units.agg(F.sum(F.size("keys"))).first()[0] or 0
    n = max(1, math.ceil(n_keys / TASK_KEYS / max(1, units.rdd.getNumPartitions())))
    keyed = units.select("set_id", F.explode("keys").alias("key"))
    return reduce(DataFrame.union, [keyed.where(F.pmod("key", F.lit(n)) == i) for i in range(n)])


def _maybe_listed(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is in ``ids`` (one column of that name), and a few others.

    A bitmap of hashed ids, 2 MB at most, drops most other rows where they are
    read, so that a join need not shuffle them.
    """
    place = F.pmod(F.xxhash64(column), F.lit(_BITMAP_BITS))
    maps = ids.select(place.alias("place")).groupBy(
        F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.col("bits").substr((at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    hit = F.expr("shiftright(__byte, __bit) & 1") == 1
    return (rows.join(F.broadcast(maps), F.bitmap_bucket_number(place) == maps["bucket"])
            .withColumn("__byte", byte.cast("int")).withColumn("__bit", (at % 8).cast("int"))
            .where(hit).select(*rows.columns))


def keep_listed(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is in ``ids`` (one column of that name)."""
    return _maybe_listed(rows, ids, column).join(ids, column, "left_semi")


def _read_sets(docs: DataFrame, units: DataFrame, ids: DataFrame, pieces: Pieces) -> DataFrame:
    """The hashes of the listed sets, from one text that holds each: set_id, hashes."""
    holders = (units.join(ids, "set_id", "left_semi").groupBy("set_id")
               .agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct())
    kind = StructType.fromDDL("set_id bigint, hashes binary")

    def run(batches):
        arrow, shingles = to_arrow_schema(kind), Shingler(pieces.shingle)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in slices(texts):
                sets = [h.tobytes() for t in texts[a:b] for *_, w in pieces.cut(t or "")
                        if len(h := shingles(w))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(np.int64(xxhash.xxh3_64_intdigest(s) - (1 << 63)))
                               for s in sets], pa.int64()), pa.array(sets, pa.binary())],
                    schema=arrow)

    return (keep_listed(docs.select("doc_id", "text"), holders, "doc_id").mapInArrow(run, kind)
            .join(ids, "set_id", "left_semi").dropDuplicates(["set_id"]))


def _filter_pairs(pairs: DataFrame, test: Callable[..., bool], columns: list[str]) -> DataFrame:
    """Pairs (a, b) for which ``test`` holds on the values of ``columns``."""
    kind = StructType.fromDDL("a bigint, b bigint")

    def run(batches):
        arrow = to_arrow_schema(kind)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                keep = pa.array([test(*x) for x in
                                 zip(*(part.column(c).to_pylist() for c in columns), strict=True)],
                                pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").filter(keep), part.column("b").filter(keep)], schema=arrow)

    return pairs.select("a", "b", *columns).mapInArrow(run, kind)


def _with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the columns of both sets, named a_* and b_*."""
    for side in "ab":
        pairs = pairs.join(sets.select(*(F.col(c).alias(side if c == "set_id" else f"{side}_{c}")
                                         for c in sets.columns)), side)
    return pairs


def _may_link(size_a, size_b, differ, percent: int):
    """Whether sets that differ in so many elements, or more, can still be linked."""
    return differ * (100 + percent) <= (100 - percent) * (size_a + size_b)


def _sets_link(a: bytes, b: bytes, percent: int) -> bool:
    a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def span(weights: np.ndarray, label: np.ndarray, test: Callable[[int, int], bool]
         ) -> list[tuple[int, int]]:
    """Pairs of rows that join all labels which pairs of finite weight that pass ``test`` connect.

    Pairs are tried from the lowest weight on, and only while their labels
    differ, so there are fewer pairs than rows. ``label`` is changed.
    """
    a, b = np.nonzero(np.triu(np.isfinite(weights)))
    order = np.argsort(weights[a, b])
    a, b, out, step = a[order], b[order], [], 256
    while len(a):
        for x, y in zip(a[:step].tolist(), b[:step].tolist(), strict=True):
            if label[x] != label[y] and test(x, y):
                label[label == label[y]] = label[x]
                out.append((x, y))
        a, b, step = a[step:], b[step:], 2 * step
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return out


class _Block:
    """Members of one pair of blocks: ids, components' numbers and which pairs may be links."""

    def __init__(self, rows: list[tuple], percent: int) -> None:
        _, i, j, ids, low, component, own, size, sketch, *rest = zip(*rows)
        self.ids, self.rest = np.array(ids), rest
        self.label = np.unique(np.array(component), return_inverse=True)[1]
        own, size = np.array(own), np.array(size, np.int32)
        width = min(map(len, sketch)) // 8
        folded = np.stack([_fold(s, width) for s in sketch])
        self.weights = np.full((len(rows), len(rows)), np.inf, np.float32)
        other = self.ids != low[0]
        for k in np.flatnonzero(other):
            o = np.flatnonzero(other & (self.label != self.label[k])
                               & (own != own[k] if i[0] < j[0] else self.ids > self.ids[k]))
            differ = np.bitwise_count(folded[o] ^ folded[k]).sum(1, dtype=np.int32)
            may = _may_link(size[o], size[k], differ, percent)
            o, near = o[may], differ[may] / (size[o[may]] + size[k])
            self.weights[k, o] = self.weights[o, k] = near


_MEMBER = ["key", "i", "j", "set_id", "low", "component", "own", "size", "sketch"]


def _per_block(dealt: DataFrame, rows: Callable[[_Block, int], list[tuple]], schema: str,
               percent: int, extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``rows`` to each pair of blocks (and its key) in which some pair may be a link."""
    kind, columns = StructType.fromDDL(schema), [*_MEMBER, *extra]

    def run(batches):
        arrow, found = to_arrow_schema(kind), []
        members = (r for batch in batches for k in range(0, batch.num_rows, 2_000)
                   for r in zip(*(batch.column(c).slice(k, 2_000).to_pylist() for c in columns),
                                strict=True))
        for (key, _, _), group in groupby(members, key=lambda r: r[:3]):
            block = _Block(list(group), percent)
            if np.isfinite(block.weights).any():
                found += rows(block, key)
            if len(found) > 50_000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*found), arrow, strict=True)],
                    schema=arrow)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*found), arrow, strict=True)],
                schema=arrow)

    return (dealt.select(*columns).repartition("key", "i", "j")
            .sortWithinPartitions("key", "i", "j").mapInArrow(run, kind))


def _deal(members: DataFrame, bytes_each: float) -> DataFrame:
    """Members of groups that hold several components, once for each pair of their blocks.

    ``bytes_each`` is what an element of a set takes where sets are compared.
    """
    groups = (members.groupBy("key")
              .agg(F.count("*").alias("n"), F.min("component").alias("first"),
                   F.max("component").alias("last"), F.sum("size").alias("elements"))
              .where("n > 2 and first < last")
              .select("key", F.ceil(F.greatest(F.col("n") / BLOCK,
                                               F.col("elements") * bytes_each / BLOCK_BYTES))
                      .cast("int").alias("blocks")))
    return (members.join(groups, "key").withColumn("own", F.pmod(F.hash("set_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
            .drop("blocks", "other"))


def join_sets(docs: DataFrame, units: DataFrame, pieces: Pieces) -> DataFrame:
    """The lowest set_id that each linked set can reach: set_id and component.

    ``units`` is a stored table of ``cut_texts(docs, pieces)``.
    """
    spark, percent = docs.sparkSession, pieces.percent
    at = scratch_dir(spark, "links")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{at}/{name}")
        return spark.read.parquet(f"{at}/{name}")

    def sketches_allow(size_a, size_b, a, b) -> bool:
        width = min(len(a), len(b)) // 8
        return _may_link(size_a, size_b,
                         int(np.bitwise_count(_fold(a, width) ^ _fold(b, width)).sum()), percent)

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{name}_pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        sets = stored(_read_sets(docs, units, ids, pieces), f"{name}_sets")
        return stored(_filter_pairs(_with_both(pairs, sets), lambda a, b: _sets_link(a, b, percent),
                                    ["a_hashes", "b_hashes"]), name)

    keyed = units.where("keys is not null").select("set_id", F.explode("keys").alias("key"))
    groups = stored(_keys_by_task(units).groupBy("key")
                    .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
                    .where("low < high").select("key", "low"), "groups")
    shared = stored(_maybe_listed(keyed, groups.select("key"), "key").distinct()
                    .join(groups, "key"), "shared")
    members = shared.select("set_id").distinct()
    sketches = stored(units.where("keys is not null").join(members, "set_id", "left_semi")
                      .select("set_id", "size", "sketch").dropDuplicates(["set_id"]), "sketches")
    stars = (shared.where("set_id > low").select(F.col("low").alias("a"), F.col("set_id").alias("b"))
             .distinct())
    links = verified(_filter_pairs(_with_both(stars, sketches), sketches_allow,
                                   ["a_size", "b_size", "a_sketch", "b_sketch"]), "stars")

    def with_components(rows: DataFrame, part: DataFrame) -> DataFrame:
        part = part.withColumnRenamed("id", "set_id")
        return (rows.join(part, "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id"))
                .join(sketches.select("set_id", "size"), "set_id"))

    def dealt(rows: DataFrame, bytes_each: float) -> DataFrame:
        """Open groups' members with their sketches, which join last and are shuffled once."""
        return _deal(rows, bytes_each).join(sketches.drop("size"), "set_id")

    def likely(block: _Block, key: int) -> list[tuple]:
        pairs = span(block.weights, block.label, lambda x, y: True)
        return [tuple(sorted((int(block.ids[x]), int(block.ids[y])))) for x, y in pairs]

    def undecided(block: _Block, key: int) -> list[tuple]:
        return [(key, int(i)) for i in block.ids[np.isfinite(block.weights).any(1)]]

    def exact(block: _Block, key: int) -> list[tuple]:
        sets = block.rest[0]
        pairs = span(block.weights, block.label, lambda x, y: _sets_link(sets[x], sets[y], percent))
        return [(int(block.ids[x]), int(block.ids[y])) for x, y in pairs]

    part = connected_components(links)
    open_ = (shared.join(part.toDF("set_id", "component"), "set_id", "left").groupBy("key")
             .agg(F.count("*").alias("n"), F.min(F.coalesce("component", "set_id")).alias("first"),
                  F.max(F.coalesce("component", "set_id")).alias("last"))
             .where("n > 2 and first < last").select("key", "n"))
    most = (shared.join(open_, "key").groupBy("set_id").agg(F.max(F.struct("n", "key")).alias("most"))
            .select("set_id", F.col("most.key").alias("key")))
    crowds = dealt(with_components(most.join(groups, "key"), part), 0.5)
    pairs = _per_block(crowds, likely, "a bigint, b bigint", percent)
    # From here on, components stand for the links that made them: stars need few passes.
    part = connected_components(part.union(verified(pairs.distinct(), "likely")))
    open_ = dealt(with_components(shared, part), 0.5)
    left = stored(_per_block(open_, undecided, "key bigint, set_id bigint", percent).distinct(),
                  "undecided")
    if left.isEmpty():
        return part.toDF("set_id", "component")
    sets = stored(_read_sets(docs, units, left.select("set_id").distinct(), pieces), "undecided_sets")
    rest = dealt(with_components(left.join(groups, "key"), part), 8.5).join(sets, "set_id")
    links = stored(_per_block(rest, exact, "a bigint, b bigint", percent, ("hashes",)), "exact")
    return connected_components(part.union(links)).toDF("set_id", "component")
