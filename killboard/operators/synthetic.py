"""Reproducible test-data jobs: permutation, corruption, pseudonyms, samples, synthetic logs.

Every random choice is a hash of a seed, a purpose and the row's content
or index, so reruns, task retries and any partitioning give the same
result, and no row is ever brought to the driver.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from killboard import config as C
from killboard.functions.text import keyed_uuid_v4

_MANTISSA = (1 << 53) - 1
# Distinct rows that a range of hashes holds at most, on average.
ROWS_PER_BUCKET = 8192
# Ranges of hashes that are counted to find the last row to damage.
_CUT_RANGES = 4096

# Damage kinds: (column, new value); kinds 6 to 9 set the column to null.
CORRUPTION_KINDS = {
    1: ("player_id", "not-a-uuid"),
    2: ("match_id", "not-a-uuid"),
    3: ("operator_id", 0),
    4: ("nb_kills", -1),
    5: ("nb_kills", 200),
    6: ("player_id", None),
    7: ("match_id", None),
    8: ("operator_id", None),
    9: ("nb_kills", None),
}


def uniform(seed: int, purpose: str, *parts: Column) -> Column:
    """A uniform double in [0, 1) from a hash of seed, purpose and parts."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *parts)
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / float(1 << 53)


def hash_int(seed: int, purpose: str, n: int, *parts: Column) -> Column:
    """A uniform integer in [0, n) from a hash of seed, purpose and parts."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *parts), F.lit(n))


def bucket_count(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a permutation of ``n_rows`` rows: a power of two from 64 to 2^20.

    About ``rows_per_bucket`` rows land in each bucket, so a bucket's
    running sum stays a small share of one task however large the input.
    """
    want = max(64, min(1 << 20, n_rows // rows_per_bucket))
    return 1 << (want - 1).bit_length()


def order_hash(seed: int, columns: Sequence[str]) -> Column:
    """The hash that decides a row's place in the seeded order."""
    return F.xxhash64(F.lit(seed), F.lit("order"), *columns)


def hash_range(h: Column, ranges: int) -> Column:
    """Which of ``ranges`` (a power of two, 2 or more) equal ranges of hashes ``h`` lies in.

    Within a range, signed order is the order of the hashes' bits as well.
    """
    return F.shiftrightunsigned(h, 65 - ranges.bit_length())


def permutation_positions(df: DataFrame, seed: int, buckets: int | None = None,
                          chunk: int = 4096, n_rows: int | None = None) -> DataFrame:
    """Give every row a distinct position in 0..n-1, in a seeded random order.

    The order is (hash, content), the hash being that of the row's content
    and the seed.  A bucket is a range of hashes, so the number of buckets,
    which follows the row count (counted here unless given), changes
    nothing: new rows move old ones back but never reorder them.  Steps:

    1. Rows are counted per bucket. A running sum over these counts, at most
       2^20, gives each bucket's first position; it is joined back as a
       broadcast of that bounded size.
    2. Rows are shuffled once, by bucket, and numbered there.  Identical rows
       take neighbouring positions in any order.
    3. Distinct rows hash evenly, so a bucket of more than 4 ``chunk`` rows
       holds large groups of copies.  Its rows are first counted with their
       number of copies; the partial aggregation collapses these before the
       exchange, and a running sum of copies gives first positions.
    4. Such rows expand into their copies again.  Rows with more than
       ``chunk`` copies expand into chunks first and are redistributed,
       so a hot group of copies is generated by many tasks.
    """
    cols = df.columns
    if buckets is None:
        buckets = bucket_count(df.count() if n_rows is None else n_rows)
    rows = (df.withColumn("_h", order_hash(seed, cols))
            .withColumn("_bucket", hash_range(F.col("_h"), buckets)))
    before = (Window.orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"),
        (F.col("_n") > 4 * chunk).alias("_crowded"))
    placed = rows.join(F.broadcast(offsets), "_bucket").drop("_bucket")
    order = Window.partitionBy("_offset").orderBy("_h", *cols)
    numbered = placed.where(~F.col("_crowded")).select(
        (F.col("_offset") + F.row_number().over(order) - 1).alias("position"), *cols)

    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = (placed.where("_crowded").groupBy("_offset", "_h", *cols)
              .agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_first", F.col("_offset") + F.sum("_copies").over(so_far)
                          - F.col("_copies")))
    small = (starts.where(F.col("_copies") <= chunk)
             .withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1))))
    n_chunks = F.ceil(F.col("_copies") / F.lit(chunk)).cast("long")
    large = (starts.where(F.col("_copies") > chunk)
             .withColumn("_c", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
             .repartition("_h", "_c")
             .withColumn("_k", F.explode(F.sequence(
                 F.col("_c") * chunk,
                 F.least(F.col("_copies"), (F.col("_c") + 1) * chunk) - 1))))
    copied = (small.unionByName(large.drop("_c"))
              .select((F.col("_first") + F.col("_k")).alias("position"), *cols))
    return numbered.unionByName(copied)


def shuffle_log(log: DataFrame, seed: int = 42) -> DataFrame:
    """Every row once per occurrence with a distinct seeded position 0..n-1."""
    return permutation_positions(log, seed)


def inject_corruption(log: DataFrame, ratio: float = 0.001, seed: int = 42) -> DataFrame:
    """Damage exactly floor(n * ratio) distinct rows, one field each.

    The damaged rows are the first ones of the seeded permutation.  Counts
    of ``_CUT_RANGES`` ranges of hashes tell in which range the last of them
    lies; only rows up to that range are put in order, all others stay where
    they are.  Each damaged row gets one of the nine kinds by a hash of its
    position.  ``kind`` is null on untouched rows, and ratio 0 returns the
    input unchanged.
    """
    cols = log.columns
    untouched = F.lit(None).cast("int").alias("kind")
    if ratio <= 0:
        return log.select("*", untouched)
    at = hash_range(order_hash(seed, cols), _CUT_RANGES)
    counts = sorted(map(tuple, log.groupBy(at.alias("range")).count().collect()))
    n_rows = sum(n for _, n in counts)
    n_damaged = math.floor(n_rows * ratio)
    if not n_damaged:
        return log.select("*", untouched)
    last = next(r for (r, _), total in zip(counts, accumulate(n for _, n in counts), strict=True)
                if total >= n_damaged)
    first_rows = permutation_positions(log.where(at <= last), seed, bucket_count(n_rows))
    kind = F.when(F.col("position") < F.lit(n_damaged),
                  (hash_int(seed, "kind", 9, F.col("position")) + 1).cast("int"))
    marked = first_rows.withColumn("kind", kind)
    out = []
    for c in cols:
        expr = F.col(c)
        for k, (target, value) in CORRUPTION_KINDS.items():
            if target == c:
                new = F.lit(value).cast(log.schema[c].dataType)
                expr = F.when(F.col("kind") == k, new).otherwise(expr)
        out.append(expr.alias(c))
    return log.where(at > last).select("*", untouched).unionByName(marked.select(*out, "kind"))


def pseudonymise_match_ids(log: DataFrame, salt: str) -> DataFrame:
    """Replace each non-null ``match_id`` with a UUID v4 keyed by a secret salt.

    A row-wise expression: no shuffle and no lookup table, so grouping by
    match gives the same multiset of results before and after.
    """
    new_id = F.when(F.col("match_id").isNotNull(), keyed_uuid_v4(F.lit(salt), F.col("match_id")))
    return log.withColumn("match_id", new_id)


def sample_matches(valid: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Every row of each match chosen, independently, with probability ``fraction``."""
    return valid.where(uniform(seed, "sample", F.col("match_id")) < F.lit(fraction))


def backfill_copies(operator_board: DataFrame, match_board: DataFrame,
                    days: Sequence[dt.date], salt: str) -> tuple[DataFrame, DataFrame]:
    """Copy both boards to each of ``days`` with fresh match ids per day.

    The copies come from exploding the (short) day list on each board row,
    so no join is involved.  Within a day one old id maps to one new id in
    both boards, since the new id is keyed by salt, day and old id.
    """
    day_array = F.array(*[F.lit(d) for d in days])

    def copy(board: DataFrame) -> DataFrame:
        return (board.withColumn("board_date", F.explode(day_array))
                .withColumn("match_id", keyed_uuid_v4(F.lit(salt), F.col("board_date"),
                                                      F.col("match_id"))))
    return copy(operator_board), copy(match_board)


def generate_match_log(spark: SparkSession, n_matches: int, seed: int = 42,
                       mean_rows: float = C.ROWS_PER_MATCH_MEAN,
                       std_rows: float = C.ROWS_PER_MATCH_STD,
                       low: int = C.ROWS_PER_MATCH_LOW, high: int = C.ROWS_PER_MATCH_HIGH,
                       operator_ids: Sequence[int] = C.DEFAULT_OPERATOR_IDS,
                       day: dt.date = C.DEFAULT_DAY, partitions: int | None = None) -> DataFrame:
    """A synthetic log of ``n_matches`` matches, generated in parallel.

    Rows per match are Normal(mean, std) (Box-Muller over two hash draws),
    clipped to [low, high] and truncated.  The player pool holds
    max(10, round(0.1 n_matches)) players; match i draws from the 10
    consecutive players starting at 10 i mod pool.  Each row draws one of
    those players, an operator and 0 to 4 kills uniformly.
    """
    if n_matches <= 0:
        return spark.createDataFrame([], C.MATCH_LOG_SCHEMA).drop("received_at")
    pool = max(10, int(round(0.1 * n_matches)))
    m = F.col("id")
    u1 = F.lit(1.0) - uniform(seed, "size-u1", m)
    u2 = uniform(seed, "size-u2", m)
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)
    n_rows = F.floor(F.least(F.greatest(F.lit(mean_rows) + F.lit(std_rows) * z, F.lit(float(low))),
                             F.lit(float(high)))).cast("int")
    matches = (spark.range(0, n_matches, numPartitions=partitions)
               .withColumn("match_id", keyed_uuid_v4(F.lit(str(seed)), F.lit("match"), m))
               .withColumn("_n", n_rows))
    rows = matches.withColumn("_r", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    slot = hash_int(seed, "player", 10, m, F.col("_r"))
    player_index = F.pmod(m * 10 + slot, F.lit(pool))
    ops = F.array(*[F.lit(i) for i in operator_ids])
    return rows.select(
        keyed_uuid_v4(F.lit(str(seed)), F.lit("player"), player_index).alias("player_id"),
        "match_id",
        F.element_at(ops, (hash_int(seed, "operator", len(operator_ids), m, F.col("_r")) + 1)
                     .cast("int")).cast("smallint").alias("operator_id"),
        hash_int(seed, "kills", C.MAX_KILLS - C.MIN_KILLS + 1, m, F.col("_r"))
        .cast("smallint").alias("nb_kills"),
        F.lit(day).alias("log_date"),
    )
