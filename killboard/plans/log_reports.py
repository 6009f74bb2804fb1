"""Jobs over the match log: each takes a session and the folder holding the
tables, and returns its result as a DataFrame.

The log is read with its declared schema and validated against the
catalogue's ids; every job then reduces it with the operators of
:mod:`killboard.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killboard.config import Rules
from killboard.operators import activity as A
from killboard.operators import leaderboards as L
from killboard.operators import profiling as P
from killboard.operators import quality as Q
from killboard.operators import validation as VO
from killboard.sources import tables as T


def load_log(spark: SparkSession, root: str) -> tuple[DataFrame, Rules]:
    """The raw match log and the validity rules from the catalogue."""
    return T.read_match_log(spark, root), T.load_rules(spark, root)


def load_valid_log(spark: SparkSession, root: str) -> DataFrame:
    """The valid rows of the match log."""
    raw, rules = load_log(spark, root)
    return VO.validate_log(raw, rules)


# Validation and its single rules.

def validate_log(spark: SparkSession, root: str) -> DataFrame:
    """Every valid row, unchanged; invalid rows dropped, repeats kept."""
    return load_valid_log(spark, root)


def filter_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose four fields are all present."""
    return VO.filter_not_null(T.read_match_log(spark, root))


def filter_uuid_v4(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose two ids are wholly lower-case UUID v4."""
    return VO.filter_uuid_v4(T.read_match_log(spark, root))


def filter_known_operator(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose operator is in the catalogue."""
    raw, rules = load_log(spark, root)
    return VO.filter_known_operator(raw, rules)


def filter_kill_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose kill count lies within 0 to 4."""
    return VO.filter_kill_range(T.read_match_log(spark, root))


# Aggregates and whole-log leaderboards.

def avg_kills_per_match_operator(spark: SparkSession, root: str) -> DataFrame:
    """Mean kills per valid row of each (match, operator), all dates pooled."""
    return L.avg_kills_per_match_operator(load_valid_log(spark, root))


def total_kills_per_match_player(spark: SparkSession, root: str) -> DataFrame:
    """Kills of each player in each match, all operators and dates."""
    return L.total_kills_per_match_player(load_valid_log(spark, root))


def best_player_kills_per_match(spark: SparkSession, root: str) -> DataFrame:
    """Each match's best single-player kill total."""
    return L.best_player_kills_per_match(load_valid_log(spark, root))


def best_player_per_match(spark: SparkSession, root: str) -> DataFrame:
    """Every player tied for best in each match, with the match's player count."""
    return L.best_players_per_match(load_valid_log(spark, root))


def operator_top_100(spark: SparkSession, root: str) -> DataFrame:
    """Each operator's 100 best matches by mean kills, the whole log as one."""
    return L.operator_board(load_valid_log(spark, root))


def match_top_10(spark: SparkSession, root: str) -> DataFrame:
    """The 10 matches whose best player has the most kills, the whole log as one."""
    return L.match_board(load_valid_log(spark, root))


# Profile.

def profile_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the log, raw and valid."""
    raw, rules = load_log(spark, root)
    return P.profile_shape(raw, rules)


def profile_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in each column of the raw log."""
    return P.profile_null_counts(T.read_match_log(spark, root))


def profile_distinct_operators(spark: SparkSession, root: str) -> DataFrame:
    """Distinct operator ids of the valid log, in ascending order."""
    return P.profile_distinct_operators(load_valid_log(spark, root))


def profile_operator_counts(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows per operator, least played first."""
    return P.profile_operator_counts(load_valid_log(spark, root))


def profile_operator_mean_kills(spark: SparkSession, root: str) -> DataFrame:
    """Mean kills per valid row of each operator, lowest first."""
    return P.profile_operator_mean_kills(load_valid_log(spark, root))


def profile_kill_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows per kill value."""
    return P.profile_kill_histogram(load_valid_log(spark, root))


def profile_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact numbers of distinct matches and players in the valid log."""
    return P.profile_distinct_counts(load_valid_log(spark, root))


def profile_rows_per_match(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows in each match."""
    return P.profile_rows_per_match(load_valid_log(spark, root))


def profile_match_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of matches of each size."""
    return P.profile_match_size_histogram(load_valid_log(spark, root))


def profile_match_size_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample deviation and bounds of rows per match."""
    return P.profile_match_size_stats(load_valid_log(spark, root))


def preview_log(spark: SparkSession, root: str) -> DataFrame:
    """A few valid rows."""
    return P.preview_log(load_valid_log(spark, root))


def profile_log(spark: SparkSession, root: str) -> DataFrame:
    """The whole profile of the log in one pass, as (section, key, value) rows."""
    raw, rules = load_log(spark, root)
    return P.profile_log(raw, rules)


# Activity.

def player_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per player and log date: matches, rows, kills and operators."""
    return A.player_daily_activity(load_valid_log(spark, root))


def match_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per match."""
    return A.match_summary(load_valid_log(spark, root))


def player_career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per player over the whole log: matches, rows, kills, best match, favourite operator."""
    return A.player_career_stats(load_valid_log(spark, root))


def operator_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Daily pick share of every catalogue operator, unplayed ones at zero."""
    raw, rules = load_log(spark, root)
    return A.operator_daily_usage(VO.validate_log(raw, rules), T.read_catalogue(spark, root),
                                  rules.operator_ids)


def operator_kill_rate_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean kills per operator and date, with the change since its previous date."""
    return A.operator_kill_rate_by_day(load_valid_log(spark, root))


def operator_side_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, kills and mean kills per catalogue side and date."""
    return A.operator_side_summary(load_valid_log(spark, root), T.read_catalogue(spark, root))


def matches_spanning_days(spark: SparkSession, root: str) -> DataFrame:
    """Matches whose valid rows arrived in more than one daily file."""
    return A.matches_spanning_days(load_valid_log(spark, root))


def match_size_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Matches with fewer than 25 or more than 82 valid rows."""
    return A.match_size_outliers(load_valid_log(spark, root))


def players_per_match_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Number of matches with each number of distinct players."""
    return A.players_per_match_histogram(load_valid_log(spark, root))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows that reached a later daily file than the rest of their match."""
    return A.late_rows_report(load_valid_log(spark, root))


# Quality.

def invalid_rows_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each validity rule, per log date."""
    raw, rules = load_log(spark, root)
    return Q.invalid_rows_by_kind(raw, rules)


def duplicate_rows_by_match(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per log date and match."""
    return Q.duplicate_rows_by_match(T.read_match_log(spark, root))


def daily_ingest_quality(spark: SparkSession, root: str) -> DataFrame:
    """One quality row per daily file."""
    raw, rules = load_log(spark, root)
    return Q.daily_ingest_quality(raw, rules)


def unknown_operator_ids(spark: SparkSession, root: str) -> DataFrame:
    """Operator ids outside the catalogue, with counts and dates."""
    raw, rules = load_log(spark, root)
    return Q.unknown_operator_ids(raw, rules)


def match_prefix_histogram(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Valid rows and distinct matches per match-id prefix of ``n`` characters."""
    valid = load_valid_log(spark, root)
    return (valid.withColumn("match_prefix", F.substring("match_id", 1, n))
            .groupBy("match_prefix")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("match_id").alias("n_matches")))
