"""Cut a table into files along a Hilbert curve.

Rows that are alike in several metadata columns get neighbouring places on the
curve, so each file covers a small box of values and a filter on any of the
columns can skip most files.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from killboard.session import checkpoint_root

#: Each column is cut into 2 ** BITS bins that hold about equally many rows.
BITS = 5


def hilbert_index(bins: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the curve of each row of ``bins`` (one column per dimension).

    Skilling's transform: undo the curve's rotations from the highest bit
    down, Gray-encode, and interleave the bits.
    """
    x = bins.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for row in x:
            high = row >> bit & 1 == 1
            swap = np.where(high, 0, (x[0] ^ row) & low)
            x[0] ^= np.where(high, low, swap)
            row ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)
    flip = reduce(np.bitwise_xor, (np.where(x[-1] >> b & 1 == 1, (1 << b) - 1, 0)
                                   for b in range(1, bits)), np.zeros_like(x[0]))
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            out = out << 1 | (row >> bit & 1)
    return out


def _as_number(df: DataFrame, name: str) -> Column:
    """A column's values as numbers in the same order; null comes first.

    Of strings, the six bytes after the beginning that all of them share count.
    """
    if isinstance(df.schema[name].dataType, NumericType):
        return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))
    raw = F.encode(F.col(name).cast("string"), "UTF-8")
    ends = df.agg(F.min(raw).alias("low"), F.max(raw).alias("high")).first()
    low, high = bytes(ends.low or b""), bytes(ends.high or b"")
    same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    six = F.rpad(F.substring(raw, same + 1, 6), 6, F.lit(b"\0"))
    return F.coalesce(F.conv(F.hex(six), 16, 10).cast("double"), F.lit(float("-inf")))


def place_on_curve(df: DataFrame, columns: list[str], bits: int = BITS) -> DataFrame:
    """``df`` with a column ``curve``: each row's place by the given columns.

    Bins are cut at quantiles over all rows. Frequent values may fill several
    quantiles; they share one bin.
    """
    numbers = {c: _as_number(df, c) for c in columns}
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    cuts = df.agg(*(F.percentile_approx(n, steps, 1000).alias(c) for c, n in numbers.items())
                  ).first()

    def bin_of(number: Column, bounds: list[float] | None) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, bounds or [0.0])), lambda cut: cut < number))

    @F.pandas_udf("bigint")
    def curve(*parts: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.column_stack(parts), bits))

    return df.withColumn("curve", curve(*(bin_of(n, cuts[c]) for c, n in numbers.items())))


def cut_runs(placed: DataFrame, shards: int, key: str) -> DataFrame:
    """Deal rows in the order of ``curve``, then ``key``, to shards of equal length.

    Shard sizes differ by one row at most. Adds ``shard`` (from 0) and
    ``slot``, the row's place in its shard, in place of columns of these names. Rows are counted per sorted
    partition, so no task sees more than its share whatever the curve's hot
    places; the sorted rows are kept in the checkpoint folder, as both passes
    need the same partitions. An empty table stays empty.
    """
    checkpoint_root(placed.sparkSession)
    ordered = (placed.drop("shard", "slot").repartitionByRange("curve", key).sortWithinPartitions("curve", key)
               .checkpoint())
    at = F.monotonically_increasing_id()
    ordered = ordered.select(F.struct("*").alias("row"), F.shiftright(at, 33).alias("part"),
                             at.bitwiseAND((1 << 33) - 1).alias("place"))
    sizes = ordered.groupBy("part").count().orderBy("part").collect()
    total = sum(r["count"] for r in sizes)
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    first = placed.sparkSession.createDataFrame(
        [(r.part, b) for r, b in zip(sizes, before)], "part bigint, before bigint")
    shard = F.expr(f"int((before + place) * {shards} div {max(total, 1)})")
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return (ordered.join(F.broadcast(first), "part")  # a row for each partition
            .withColumn("shard", shard).withColumn("slot", F.col("before") + F.col("place") - start)
            .select("row.*", "shard", "slot"))


def shard_ranges(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each shard's rows and the range of each column: what a reader prunes by."""
    return rows.groupBy("shard").agg(
        F.count("*").alias("rows"),
        *(f(c).alias(f"{n}_{c}") for c in columns for n, f in (("min", F.min), ("max", F.max))))
