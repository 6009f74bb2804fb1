"""Schemas and the game's fixed rules.

Every rule that decides whether a log row is valid, and every size of a
leaderboard, lives here so that jobs take them as parameters with these
defaults.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Playable operators (characters) of the game, by id, in ascending order.
DEFAULT_OPERATOR_IDS = (
    14, 24, 30, 46, 64, 72, 73, 84, 100, 107, 109, 112,
    130, 132, 173, 193, 194, 211, 230, 233, 237, 241, 245, 253,
)

# Kill counts a single log row may carry, both bounds inclusive.
MIN_KILLS = 0
MAX_KILLS = 4

# Rows per match of a normal match: mean, standard deviation and clip bounds.
ROWS_PER_MATCH_MEAN = 55.833
ROWS_PER_MATCH_STD = 9.333
ROWS_PER_MATCH_LOW = 25
ROWS_PER_MATCH_HIGH = 82

# Leaderboard sizes and the rolling window length, in stored days.
OPERATOR_BOARD_SIZE = 100
MATCH_BOARD_SIZE = 10
ROLLING_DAYS = 7

# Lower-case hyphenated UUID v4, anchored at both ends.  ``\z`` rather than
# ``$`` so that a trailing newline does not pass.
UUID_V4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"

# Default day of the daily run, and the earlier days that placeholder
# history is written for (ten distinct dates).
DEFAULT_DAY = dt.date(2024, 10, 27)
BACKFILL_FIRST_DAY = dt.date(2024, 10, 17)
BACKFILL_LAST_DAY = dt.date(2024, 10, 26)

LOG_COLUMNS = ("player_id", "match_id", "operator_id", "nb_kills")

# The four fields of a log line, as written in the headerless text files.
LOG_LINE_SCHEMA = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("operator_id", T.ShortType()),
    T.StructField("nb_kills", T.ShortType()),
])

# A day's match log as stored in the lake: one kill count for a player using
# an operator in a match.  The log has no key; repeated rows all count.
MATCH_LOG_SCHEMA = T.StructType(LOG_LINE_SCHEMA.fields + [
    T.StructField("log_date", T.DateType()),
    T.StructField("received_at", T.TimestampType()),
])

RAW_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

CATALOGUE_SCHEMA = T.StructType([
    T.StructField("operator_id", T.LongType()),
    T.StructField("operator_name", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("added_on", T.DateType()),
])

OPERATOR_BOARD_SCHEMA = T.StructType([
    T.StructField("board_date", T.DateType()),
    T.StructField("operator_id", T.ShortType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("nb_kills", T.DoubleType()),
    T.StructField("stored_at", T.TimestampType()),
])

MATCH_BOARD_SCHEMA = T.StructType([
    T.StructField("board_date", T.DateType()),
    T.StructField("match_id", T.StringType()),
    T.StructField("nb_kills", T.LongType()),
    T.StructField("stored_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Rules:
    """Validity rules of a log row."""

    operator_ids: tuple[int, ...] = DEFAULT_OPERATOR_IDS
    min_kills: int = MIN_KILLS
    max_kills: int = MAX_KILLS
    uuid_pattern: str = UUID_V4_PATTERN
