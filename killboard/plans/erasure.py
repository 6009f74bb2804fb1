"""Players' requests to be forgotten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators.validation import validate_log
from killboard.plans.boards import store_daily_boards
from killboard.session import keep_partitions_open, scratch_dir
from killboard.sources.board_store import BoardStore


def _plain_id(column: str) -> Column:
    """An id without blanks at its ends, A to Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.trim(column, F.lit(" \t")), upper, upper.lower())


def read_kept_log(spark: SparkSession, path: str) -> DataFrame:
    """The log that :func:`erase_players` has written."""
    return (spark.read.schema(C.MATCH_LOG_SCHEMA).parquet(path)
            .select(*C.MATCH_LOG_SCHEMA.fieldNames()))


def erase_players(log: DataFrame, requests: DataFrame, rules: C.Rules, store: BoardStore,
                  path: str) -> DataFrame:
    """Write ``log`` without the rows of the players in ``requests`` and mend the stored boards.

    A row also belongs to a player if its id is padded or has capitals. All
    other rows stay as they are, invalid and repeated ones too. ``path`` must
    be a new folder: the old log is left for its owner to delete. Dates that
    lost rows get both boards anew from what is left; boards of other dates
    aren't touched. With the same requests again, nothing changes. The requests
    are stored first: Spark then sees how few they are and need not shuffle the
    log to match them, and the kept rows stay in the files' order.
    """
    spark, at = log.sparkSession, scratch_dir(log.sparkSession, "erasure-requests")
    (requests.select(_plain_id("player_id").alias("asked")).where("asked is not null").distinct()
     .write.parquet(at))
    asked = spark.read.schema("asked string").parquet(at)
    owner = _plain_id("player_id") == F.col("asked")
    days = [r.log_date for r in log.join(asked, owner, "left_semi").select("log_date").distinct().collect()]
    keep_partitions_open(spark)
    log.join(asked, owner, "left_anti").write.partitionBy("log_date").parquet(path)
    kept = read_kept_log(spark, path)
    if days:
        store_daily_boards(store, validate_log(kept.where(F.col("log_date").isin(days)), rules), days)
    return kept
