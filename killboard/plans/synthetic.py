"""Test-data jobs over the stored tables: each takes a session and the table
folder, and derives its input from the log so that its work grows with it."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators import leaderboards as L
from killboard.operators import synthetic as G
from killboard.operators.validation import validate_log
from killboard.plans.boards import store_entries
from killboard.session import scratch_dir
from killboard.sources import board_store as S
from killboard.sources import tables as T

SALT_CONF = "killboard.pseudonym.salt"


def _salt(spark: SparkSession) -> str:
    """The secret salt from the session settings, else a fresh random one."""
    return spark.conf.get(SALT_CONF, None) or secrets.token_hex(16)


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return validate_log(T.read_match_log(spark, root), T.load_rules(spark, root))


def shuffle_log_job(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Every log row with a distinct seeded position."""
    return G.shuffle_log(T.read_match_log(spark, root), seed)


def inject_corruption_job(spark: SparkSession, root: str, ratio: float = 0.001,
                          seed: int = 42) -> DataFrame:
    """The valid log with floor(n * ratio) rows damaged, each tagged with its kind."""
    return G.inject_corruption(_valid(spark, root), ratio, seed)


def pseudonymise_match_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """The log with every match id replaced by a salted UUID v4."""
    return G.pseudonymise_match_ids(T.read_match_log(spark, root), _salt(spark))


def sample_matches_job(spark: SparkSession, root: str, fraction: float = 0.01,
                       seed: int = 42) -> DataFrame:
    """Every valid row of about one match in a hundred, chosen by match."""
    return G.sample_matches(_valid(spark, root), fraction, seed)


def backfill_daily_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Both boards of the whole log copied to ten earlier dates with fresh ids."""
    valid = _valid(spark, root)
    days = [C.BACKFILL_FIRST_DAY + dt.timedelta(days=i)
            for i in range((C.BACKFILL_LAST_DAY - C.BACKFILL_FIRST_DAY).days + 1)]
    ops, matches = G.backfill_copies(L.operator_board(valid), L.match_board(valid), days,
                                     _salt(spark))
    store = S.BoardStore(spark, scratch_dir(spark, "backfill")).create()
    store.replace_days(S.OPERATOR, ops, days)
    store.replace_days(S.MATCH, matches, days)
    return store_entries(store)


def approx_distinct_players_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players and matches per log date (HyperLogLog++, 1% error)."""
    return _valid(spark, root).groupBy("log_date").agg(
        F.approx_count_distinct("player_id", 0.01).cast("double").alias("n_players_est"),
        F.approx_count_distinct("match_id", 0.01).cast("double").alias("n_matches_est"))


def approx_rows_per_match_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of rows per match, per log date."""
    ps = [0.5, 0.9, 0.99]
    sizes = _valid(spark, root).groupBy("log_date", "match_id").agg(
        F.count(F.lit(1)).alias("n"))
    q = sizes.groupBy("log_date").agg(
        F.percentile_approx("n", ps, 10000).alias("qs"))
    return q.select("log_date", F.posexplode("qs").alias("i", "value")).select(
        "log_date", F.element_at(F.array(*[F.lit(p) for p in ps]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"))


def approx_top_players_by_rows(spark: SparkSession, root: str, k: int = 100,
                               tracked: int = 10_000) -> DataFrame:
    """Players with the most valid rows, at most ``k``, from one bounded-memory pass.

    ``approx_top_k`` keeps a frequent-items sketch of at most ``tracked``
    counters per task and merges the sketches, so memory does not grow with
    the number of players.  Its count error is a few parts in ``tracked``
    of the row total, well inside 0.1%, so every player above 1% of the
    rows is among the ``k`` returned.
    """
    top = _valid(spark, root).agg(
        F.expr(f"approx_top_k(player_id, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("player_id"), F.col("t.count").cast("double").alias("est_rows"))
