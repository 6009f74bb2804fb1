"""Link near-duplicate embedding vectors without comparing all pairs.

Filters are spherical caps around random directions. The directions form a
product code: each is a choice of one short codeword per block of dimensions,
so a vector's best filters are listed from its best codewords without looking
at all directions. Vectors that are close share a filter with high
probability; those that do are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.llm.components import connected_components
from killboard.session import scratch_dir

#: Filters that each vector passes.
FILTERS = 16
#: Vectors that a filter holds on average, and the most that are compared at once.
PER_FILTER, BLOCK = 256, 1_000


def _codes(dimensions: int, words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation and the codewords of each of two blocks of dimensions."""
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
    return rotation, rng.normal(size=(2, words, -(-dimensions // 2)))


def best_filters(vectors: np.ndarray, words: int, filters: int = FILTERS,
                 seed: int = 42) -> np.ndarray:
    """Numbers of the ``filters`` directions nearest to each vector, ascending.

    The sum of the i-th best score in one block and the j-th best in the other
    can be among the best n sums only if i * j <= n, so few sums are formed.
    """
    rotation, codes = _codes(vectors.shape[1], words, seed)
    turned = np.pad(vectors @ rotation, ((0, 0), (0, vectors.shape[1] % 2)))
    half = turned.shape[1] // 2
    scores = [turned[:, k * half:(k + 1) * half] @ codes[k].T for k in (0, 1)]
    n = min(filters, words)
    order = [np.argsort(-s, axis=1)[:, :n] for s in scores]
    top = [np.take_along_axis(s, o, 1) for s, o in zip(scores, order, strict=True)]
    i, j = np.nonzero(np.outer(np.arange(1, n + 1), np.arange(1, n + 1)) <= filters)
    best = np.argsort(-(top[0][:, i] + top[1][:, j]), axis=1)[:, :filters]
    return np.sort(np.take_along_axis(order[0][:, i] * words + order[1][:, j], best, 1), axis=1)


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """The lowest row that each row of a symmetric link matrix reaches."""
    label = np.arange(len(linked))
    while True:
        near = np.where(linked, label, len(label)).min(1)
        new = np.minimum(label, near)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_vectors(vectors: DataFrame, cosine: float = 0.95, seed: int = 42) -> DataFrame:
    """Near-duplicates of each vector.

    ``vectors`` needs vec_id (unique) and embedding, an array of numbers of
    equal length; other columns are ignored. Vectors that are null or zero or
    have null or non-finite components are linked with nothing, nor are those
    without a vec_id.

    Returns vec_id, n_links (other vectors whose cosine with it is ``cosine``
    or more) and component_id (the smallest vec_id reachable by links). All
    links reported are exact; a pair right at the bound is missed with a
    probability well under 1%.

    Equal vectors are compared as one. Within a filter, vectors are compared
    block by block and only counts and a spanning forest of the links leave
    the task, never the pairs. A pair that shares several filters counts in
    the lowest of them.
    """
    spark = vectors.sparkSession
    at = scratch_dir(spark, "vectors")
    given = vectors.select("vec_id", F.when(
        F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("v"))
    usable = F.coalesce(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0), F.lit(False))
    (given.where(usable).groupBy("v").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
     .write.parquet(f"{at}/distinct"))
    distinct = spark.read.parquet(f"{at}/distinct")
    total = distinct.count()
    words = max(8, int(np.ceil(np.sqrt(total * FILTERS / PER_FILTER))))
    kind = StructType.fromDDL("filter bigint, id bigint, copies bigint, v array<double>, "
                              "filters array<bigint>")

    def unit(column) -> np.ndarray:
        v = np.array(column.to_pylist(), np.float64)
        v /= np.abs(v).max(1, keepdims=True)  # the squares of very large or small ones
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    def assign(batches):
        arrow = to_arrow_schema(kind)
        for batch in batches:
            for i in range(0, batch.num_rows, 2_000):
                part = batch.slice(i, 2_000)
                v = unit(part.column("v"))
                found = best_filters(v, words, seed=seed)
                row = pa.array(np.repeat(np.arange(len(v)), found.shape[1]))
                lists = lambda x: pa.array(list(x)).take(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.ravel()), part.column("id").take(row),
                     part.column("copies").take(row), lists(v), lists(found)], schema=arrow)

    passed = distinct.mapInArrow(assign, kind)
    crowded = (passed.groupBy("filter").count().where(F.col("count") > BLOCK)
               .select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (passed.join(crowded, "filter", "left")
             .withColumn("own", F.pmod(F.hash("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
             .drop("blocks", "other"))
    links = StructType.fromDDL("id bigint, n bigint, root bigint")

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies, own = (table.column(c).to_numpy() for c in ("id", "copies", "own"))
        v = np.array(table.column("v").to_pylist())
        linked = v @ v.T >= cosine
        np.fill_diagonal(linked, False)
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        if i < j:
            linked &= own[:, None] != own
        some = np.flatnonzero(linked.any(1))
        linked, ids, copies = linked[np.ix_(some, some)], ids[some], copies[some]
        filters = np.array(table.column("filters").take(pa.array(some)).to_pylist(), np.int64)
        if not len(some):
            return to_arrow_schema(links).empty_table()
        lower = np.where(filters < table.column("filter")[0].as_py(), filters, -1)
        names, place = np.unique(lower, return_inverse=True)
        has = np.zeros((len(some), len(names)), np.float32)
        has[np.arange(len(some))[:, None], place.reshape(lower.shape)] = 1
        has[:, names == -1] = 0
        counted = linked & (has @ has.T == 0)
        return pa.table([pa.array(ids), pa.array((counted * copies).sum(1)),
                         pa.array(ids[_local_groups(linked)])], schema=to_arrow_schema(links))

    dealt.groupBy("filter", "i", "j").applyInArrow(compare, links).write.parquet(f"{at}/links")
    found = spark.read.parquet(f"{at}/links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("id", "root"))
    whole = (distinct.join(counts, "id", "left").join(groups, "id", "left")
             .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "id").alias("component")))
    return (given.join(whole, "v", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
