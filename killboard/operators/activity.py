"""Per-match, per-player and per-operator summaries of the valid log.

Aggregations go from fine to coarse keys (match and player first, then
match), so partial aggregation reduces a hot match or a busy player before
any exchange, and joins only ever meet already-aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killboard.config import ROWS_PER_MATCH_HIGH, ROWS_PER_MATCH_LOW


def player_daily_activity(valid: DataFrame) -> DataFrame:
    """Per (player, log date): distinct matches, rows, kills, distinct operators."""
    return valid.groupBy("player_id", "log_date").agg(
        F.count_distinct("match_id").alias("n_matches"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("nb_kills").cast("long").alias("total_kills"),
        F.count_distinct("operator_id").alias("n_operators"),
    )


def match_summary(valid: DataFrame) -> DataFrame:
    """One row per match: size, players, operators, kills, best player and dates.

    Per-player totals give rows, players, kills, the best player and the
    date and time bounds; the distinct operators and dates come from a
    second aggregate.  Both come out hash-partitioned on ``match_id``, so
    their join adds no exchange.
    """
    per_player = valid.groupBy("match_id", "player_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("nb_kills").alias("kills"),
        F.min("log_date").alias("d0"), F.max("log_date").alias("d1"),
        F.min("received_at").alias("t0"), F.max("received_at").alias("t1"))
    by_match = per_player.groupBy("match_id").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_players"),
        F.sum("kills").cast("long").alias("total_kills"),
        F.max("kills").cast("long").alias("best_player_kills"),
        F.min("d0").alias("first_log_date"), F.max("d1").alias("last_log_date"),
        F.min("t0").alias("first_received_at"), F.max("t1").alias("last_received_at"))
    distincts = valid.groupBy("match_id").agg(
        F.count_distinct("operator_id").alias("n_operators"),
        F.count_distinct("log_date").alias("n_log_dates"))
    return by_match.join(distincts, "match_id").select(
        "match_id", "n_rows", "n_players", "n_operators", "total_kills", "best_player_kills",
        "first_log_date", "last_log_date", "n_log_dates", "first_received_at",
        "last_received_at")


def player_career_stats(valid: DataFrame) -> DataFrame:
    """Per player over the whole log: matches, rows, kills, best match, favourite operator.

    The favourite operator is the one with most of the player's rows, the
    lowest id on a tie.
    """
    per_match = valid.groupBy("player_id", "match_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("nb_kills").alias("kills"))
    career = per_match.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("kills").cast("long").alias("total_kills"),
        F.max("kills").cast("long").alias("best_match_kills"))
    per_op = valid.groupBy("player_id", "operator_id").agg(F.count(F.lit(1)).alias("n"))
    favourite = per_op.groupBy("player_id").agg(
        F.max_by("operator_id", F.struct(F.col("n"), -F.col("operator_id")))
        .alias("top_operator_id"))
    days = valid.groupBy("player_id").agg(F.count_distinct("log_date").alias("active_days"))
    return (career.join(favourite, "player_id").join(days, "player_id")
            .select("player_id", "n_matches", "n_rows", "total_kills", "best_match_kills",
                    "top_operator_id", "active_days"))


def operator_daily_usage(valid: DataFrame, catalogue: DataFrame,
                         operator_ids: tuple[int, ...]) -> DataFrame:
    """Daily pick share of each catalogue operator, unplayed ones at zero.

    The log is read once: its counts per (date, operator) are gathered by date,
    at most one for each operator, and every catalogue id looks up its own.
    """
    usage = valid.groupBy("log_date", "operator_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("match_id").alias("n_matches"))
    days = usage.groupBy("log_date").agg(
        F.map_from_entries(F.collect_list(
            F.struct("operator_id", F.struct("n_rows", "n_matches")))).alias("played"),
        F.sum("n_rows").alias("day_rows"))
    ids = F.array(*[F.lit(i).cast("smallint") for i in operator_ids])
    names = catalogue.select(F.col("operator_id").cast("smallint").alias("operator_id"),
                             "operator_name", "side")
    own = F.try_element_at("played", F.col("operator_id"))
    n_rows = F.coalesce(own["n_rows"], F.lit(0)).cast("long")
    return (days.withColumn("operator_id", F.explode(ids))
            .join(F.broadcast(names), "operator_id", "left")
            .select("log_date", "operator_id", "operator_name", "side", n_rows.alias("n_rows"),
                    F.coalesce(own["n_matches"], F.lit(0)).cast("long").alias("n_matches"),
                    (n_rows / F.col("day_rows")).alias("share")))


def operator_kill_rate_by_day(valid: DataFrame) -> DataFrame:
    """Mean kills per row for each operator and date, and the change since its last date."""
    daily = valid.groupBy("operator_id", "log_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("nb_kills").alias("mean_kills"))
    w = Window.partitionBy("operator_id").orderBy("log_date")
    return daily.withColumn("change", F.col("mean_kills") - F.lag("mean_kills").over(w))


def operator_side_summary(valid: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows, kills and mean kills per catalogue side and date.

    The log is reduced to one row per (date, operator) before it meets the
    catalogue, so the join is between two small tables.
    """
    daily = valid.groupBy("log_date", "operator_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("nb_kills").alias("kills"))
    sides = catalogue.select(F.col("operator_id").cast("smallint").alias("operator_id"), "side")
    return (daily.join(F.broadcast(sides), "operator_id")
            .groupBy("log_date", "side")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.sum("kills").cast("long").alias("total_kills"))
            .withColumn("mean_kills", F.col("total_kills") / F.col("n_rows")))


def rows_per_match_date(valid: DataFrame) -> DataFrame:
    """Rows and latest arrival of each match in each daily file."""
    return valid.groupBy("match_id", "log_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("received_at").alias("last_received_at"))


def matches_spanning_days(valid: DataFrame) -> DataFrame:
    """Matches whose rows arrived in two or more daily files, per file."""
    w = Window.partitionBy("match_id")
    return (rows_per_match_date(valid)
            .withColumn("n_log_dates", F.count(F.lit(1)).over(w))
            .where(F.col("n_log_dates") >= 2)
            .select("match_id", "log_date", "n_rows", "n_log_dates"))


def match_size_outliers(valid: DataFrame, low: int = ROWS_PER_MATCH_LOW,
                        high: int = ROWS_PER_MATCH_HIGH) -> DataFrame:
    """Matches with fewer than ``low`` or more than ``high`` valid rows."""
    per_date = rows_per_match_date(valid)
    sizes = per_date.groupBy("match_id").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_log_dates"))
    return (sizes.where((F.col("n_rows") < low) | (F.col("n_rows") > high))
            .select("match_id", "n_rows",
                    F.when(F.col("n_rows") < low, "short").otherwise("long").alias("kind"),
                    "n_log_dates"))


def players_per_match_histogram(valid: DataFrame) -> DataFrame:
    """Number of matches with each number of distinct players."""
    players = valid.groupBy("match_id", "player_id").agg(F.count(F.lit(1)).alias("n"))
    per_match = players.groupBy("match_id").agg(F.count(F.lit(1)).alias("n_players"))
    return per_match.groupBy("n_players").agg(F.count(F.lit(1)).alias("n_matches"))


def late_rows_report(valid: DataFrame) -> DataFrame:
    """Rows that reached a later daily file than their match's first one.

    The delay of a late file is measured from the latest arrival of the
    match's rows in its first file.  Everything after the first aggregate
    runs on one row per (match, file).
    """
    per_date = rows_per_match_date(valid)
    w = Window.partitionBy("match_id")
    anchored = (per_date
                .withColumn("first_date", F.min("log_date").over(w))
                .withColumn("anchor", F.max(F.when(F.col("log_date") == F.col("first_date"),
                                                   F.col("last_received_at"))).over(w)))
    late = anchored.where(F.col("log_date") > F.col("first_date"))
    delay = (F.unix_micros("last_received_at") - F.unix_micros("anchor")) / F.lit(3.6e9)
    return late.select("log_date", "match_id", "first_date",
                       F.col("n_rows").alias("n_late"), delay.alias("max_delay_hours"))
