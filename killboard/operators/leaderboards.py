"""The two leaderboards, their building blocks and their merges.

Operator board: for each operator, the matches with the highest mean kills
per log row of that operator.  Match board: the matches whose best single
player has the most kills.  Merges of stored boards pool entries without
re-aggregating, so a match stored on two days competes as two entries.

Ties at a cut are broken by ``match_id`` ascending (then by ``board_date``
in merges), which is one of the legal orders and makes every result
independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killboard.config import MATCH_BOARD_SIZE, OPERATOR_BOARD_SIZE
from killboard.operators.topk import top_k_per_group


def avg_kills_per_match_operator(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean kills per log row of each (match, operator), pooled across players.

    Two-phase aggregation: the partial sum and count run before the
    exchange, so a hot match is spread over its operators' hash partitions
    and already reduced per task.
    """
    return (valid.groupBy(*by, "match_id", "operator_id")
            .agg(F.avg("nb_kills").alias("nb_kills"), F.count(F.lit(1)).alias("n_rows")))


def total_kills_per_match_player(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """A player's kills in a match, summed across operators."""
    return (valid.groupBy(*by, "match_id", "player_id")
            .agg(F.sum("nb_kills").cast("long").alias("nb_kills")))


def best_player_kills_per_match(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each match's score: the largest per-player kill total in it.

    Grouped on (match, player) first, then on match.  Keeping the player in
    the first shuffle key spreads a hot match over many tasks; a single
    exchange on ``match_id`` would send all its raw rows to one task.
    """
    return (total_kills_per_match_player(valid, by)
            .groupBy(*by, "match_id").agg(F.max("nb_kills").alias("nb_kills")))


def operator_board(valid: DataFrame, k: int = OPERATOR_BOARD_SIZE,
                   by: Sequence[str] = ()) -> DataFrame:
    """Each operator's ``k`` matches with the highest mean kills per row."""
    scores = avg_kills_per_match_operator(valid, by).drop("n_rows")
    ranked = top_k_per_group(scores, [*by, "operator_id"],
                             [F.desc("nb_kills"), F.asc("match_id")], k)
    return ranked.select(*by, "operator_id", "rank", "match_id", "nb_kills")


def match_board(valid: DataFrame, k: int = MATCH_BOARD_SIZE,
                by: Sequence[str] = ()) -> DataFrame:
    """The ``k`` matches whose best single player has the most kills."""
    scores = best_player_kills_per_match(valid, by)
    ranked = top_k_per_group(scores, list(by), [F.desc("nb_kills"), F.asc("match_id")], k)
    return ranked.select(*by, "rank", "match_id", "nb_kills")


def merge_operator_boards(boards: DataFrame, k: int = OPERATOR_BOARD_SIZE,
                          by: Sequence[str] = ()) -> DataFrame:
    """Pool stored operator boards and keep the ``k`` best entries per operator.

    ``boards`` holds (board_date, operator_id, match_id, nb_kills); no
    re-aggregation happens, so each stored entry competes on its own.
    """
    ranked = top_k_per_group(boards, [*by, "operator_id"],
                             [F.desc("nb_kills"), F.asc("match_id"), F.asc("board_date")], k)
    return ranked.select(*by, "operator_id", "rank", "match_id", "nb_kills", "board_date")


def merge_match_boards(boards: DataFrame, k: int = MATCH_BOARD_SIZE,
                       by: Sequence[str] = ()) -> DataFrame:
    """Pool stored match boards and keep the ``k`` best entries overall."""
    ranked = top_k_per_group(boards, list(by),
                             [F.desc("nb_kills"), F.asc("match_id"), F.asc("board_date")], k)
    return ranked.select(*by, "rank", "match_id", "nb_kills", "board_date")


def best_players_per_match(valid: DataFrame) -> DataFrame:
    """Every player tied for the best kill total of each match.

    Each match's best total and player count come from a partial-then-final
    aggregate, joined back to the (match, player) totals on the match and
    the best score.  No window holds a whole match's players in one task,
    and AQE can split a hot match's side of the join.
    """
    totals = total_kills_per_match_player(valid)
    per_match = totals.groupBy("match_id").agg(
        F.max("nb_kills").alias("nb_kills"), F.count(F.lit(1)).alias("n_players"))
    return (totals.join(per_match, ["match_id", "nb_kills"])
            .select("match_id", "player_id", "nb_kills", F.col("n_players").cast("long")))
