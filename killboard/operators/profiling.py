"""Exploration profile of a log: shape, nulls, operator use, kills, match sizes.

Each function takes a log DataFrame (raw or validated, as its name says)
and returns a small DataFrame.  Rankings are numbered with ``row_number``
over at most one row per operator or kill value, so their single-partition
window stays tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killboard.config import Rules
from killboard.functions import validation as V

LOG_FIELDS = ("player_id", "match_id", "operator_id", "nb_kills", "log_date", "received_at")


def profile_shape(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Row and column counts of the log, raw and after validation, in one scan."""
    n_cols = len(raw.columns)
    counts = raw.agg(F.count(F.lit(1)).alias("raw"),
                     F.count_if(V.is_valid(rules)).alias("valid"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n_rows")),
        F.struct(F.lit("valid").alias("stage"), F.col("valid").alias("n_rows")),
    )).alias("s")).select(
        "s.stage", F.col("s.n_rows").cast("long").alias("n_rows"),
        F.lit(n_cols).cast("int").alias("n_columns"))


def profile_null_counts(raw: DataFrame, columns=LOG_FIELDS) -> DataFrame:
    """Nulls per column of the raw log, in one scan, one row per column."""
    counts = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.col(c).cast("long").alias("n_nulls"))
        for i, c in enumerate(columns)
    ])).alias("s")).select("s.column_name", F.col("s.position").cast("int").alias("position"),
                                  "s.n_nulls")


def profile_distinct_operators(valid: DataFrame) -> DataFrame:
    """Sorted distinct operator ids, ranked from 1."""
    ops = valid.select("operator_id").distinct()
    return ops.select(F.row_number().over(Window.orderBy("operator_id")).cast("int").alias("rank"),
                      "operator_id")


def profile_operator_counts(valid: DataFrame) -> DataFrame:
    """Rows per operator, least played first."""
    counts = valid.groupBy("operator_id").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy("n_rows", "operator_id")
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "operator_id", "n_rows")


def profile_operator_mean_kills(valid: DataFrame) -> DataFrame:
    """Mean kills per row for each operator, lowest first."""
    means = valid.groupBy("operator_id").agg(F.avg("nb_kills").alias("mean_kills"))
    w = Window.orderBy("mean_kills", "operator_id")
    return means.select(F.row_number().over(w).cast("int").alias("rank"), "operator_id",
                        "mean_kills")


def profile_kill_histogram(valid: DataFrame) -> DataFrame:
    """Rows per kill value."""
    return valid.groupBy("nb_kills").agg(F.count(F.lit(1)).alias("n_rows"))


def profile_distinct_counts(valid: DataFrame) -> DataFrame:
    """Exact numbers of distinct matches and players."""
    return valid.agg(F.count_distinct("match_id").alias("n_matches"),
                     F.count_distinct("player_id").alias("n_players"))


def profile_rows_per_match(valid: DataFrame) -> DataFrame:
    """Valid rows in each match."""
    return valid.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_rows"))


def profile_match_size_histogram(valid: DataFrame) -> DataFrame:
    """Number of matches of each size."""
    return (profile_rows_per_match(valid).groupBy("n_rows")
            .agg(F.count(F.lit(1)).alias("n_matches")))


def profile_match_size_stats(valid: DataFrame) -> DataFrame:
    """Mean, sample deviation, minimum and maximum of rows per match."""
    sizes = profile_rows_per_match(valid)
    return sizes.agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg("n_rows").alias("mean_rows"),
        F.stddev_samp("n_rows").alias("std_rows"),
        F.min("n_rows").alias("min_rows"),
        F.max("n_rows").alias("max_rows"),
    )


def preview_log(valid: DataFrame, n: int = 5) -> DataFrame:
    """A few valid rows; the scan stops as soon as ``n`` are found."""
    return valid.limit(n)


def _entry(section: str, key, value):
    key_col = key if not isinstance(key, str) else F.lit(key)
    return F.struct(F.lit(section).alias("section"), key_col.cast("string").alias("key"),
                    value.cast("double").alias("value"))


def profile_log(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The whole profile in one pass over the log, as (section, key, value) rows.

    One aggregation with grouping sets over the raw log gives the overall
    counts and null counts, and the valid rows per operator, kill value,
    match and player; each of its rows turns into its section's entries.
    A second, much smaller grouping over the per-match and per-player rows
    gives the distinct counts and the match-size histogram and statistics.
    Both read the same aggregate, whose exchange Spark plans once.
    """
    flagged = raw.withColumn("_valid", V.is_valid(rules).cast("int"))
    grouped = flagged.groupingSets(
        [[], ["operator_id"], ["nb_kills"], ["match_id"], ["player_id"]],
        "operator_id", "nb_kills", "match_id", "player_id",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.sum("_valid").alias("valid_rows"),
        F.sum(F.when(F.col("_valid") == 1, F.col("nb_kills"))).alias("valid_kills"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in LOG_FIELDS],
    )
    # grouping_id bits follow the grouping columns: operator, kills, match, player.
    gid_total, gid_op, gid_kills, gid_match, gid_player = 15, 7, 11, 13, 14
    gid, valid_rows = F.col("gid"), F.col("valid_rows")
    total_entries = F.array(
        _entry("shape", "raw_rows", F.col("raw_rows")),
        _entry("shape", "valid_rows", valid_rows),
        _entry("shape", "n_columns", F.lit(len(raw.columns))),
        *[_entry("null_count", c, F.col(f"null_{c}")) for c in LOG_FIELDS])
    op_entries = F.array(
        _entry("operator_rows", F.col("operator_id"), valid_rows),
        _entry("operator_mean_kills", F.col("operator_id"), F.col("valid_kills") / valid_rows))
    kill_entries = F.array(_entry("kill_histogram", F.col("nb_kills"), valid_rows))
    first = grouped.where((gid == gid_total) | ((gid.isin(gid_op, gid_kills)) & (valid_rows > 0)))
    first = first.select(F.explode(
        F.when(gid == gid_total, total_entries).when(gid == gid_op, op_entries)
        .otherwise(kill_entries)).alias("e"))

    sizes = (grouped.where(gid.isin(gid_match, gid_player) & (valid_rows > 0))
             .select("gid", valid_rows.alias("n")))
    second = sizes.groupingSets([["gid", "n"], ["gid"]], "gid", "n").agg(
        F.grouping_id().alias("level"), F.count(F.lit(1)).alias("c"), F.avg("n").alias("mean"),
        F.stddev_samp("n").alias("std"), F.min("n").alias("min"), F.max("n").alias("max"))
    per_size = (gid == gid_match) & (F.col("level") == 0)
    match_totals = (gid == gid_match) & (F.col("level") == 1)
    player_totals = (gid == gid_player) & (F.col("level") == 1)
    second = second.where(per_size | match_totals | player_totals).select(F.explode(
        F.when(per_size, F.array(_entry("match_size_histogram", F.col("n"), F.col("c"))))
        .when(match_totals, F.array(
            _entry("distinct_counts", "n_matches", F.col("c")),
            *[_entry("match_size_stats", f"{m}_rows", F.col(m))
              for m in ("mean", "std", "min", "max")]))
        .otherwise(F.array(_entry("distinct_counts", "n_players", F.col("c"))))).alias("e"))
    return first.unionAll(second).select("e.section", "e.key", "e.value")
