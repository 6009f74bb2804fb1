"""Both daily boards kept current through the day from stored running totals.

Log rows arrive in hourly batches. After each batch, the totals per match and
operator and per match and player of the dates that it touched are stored anew,
as a version named after the batch's hour. The next batch starts from the
latest earlier version, so no log row is read twice, and a batch that is
repeated after a failure replaces its own version and changes nothing else.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators.topk import top_k_per_group
from killboard.plans.log_reports import load_valid_log
from killboard.session import keep_partitions_open, scratch_dir
from killboard.sources.files import delete_folder

_KEYS = {"operator": ["log_date", "match_id", "operator_id"],
         "match": ["log_date", "match_id", "player_id"]}
_TOTALS = ("match_id string, operator_id smallint, player_id string, n bigint, kills bigint, "
           "board string, log_date date, hour timestamp")
_ENTRIES = ("operator_id smallint, rank int, match_id string, nb_kills double, "
            "board string, log_date date, as_of timestamp")


def _write(rows: DataFrame, path: str, *parts: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def _stored_totals(spark: SparkSession, path: str, before: dt.datetime) -> DataFrame:
    """Each date's latest totals from before an hour."""
    stored = spark.read.schema(_TOTALS).parquet(path).where(F.col("hour") < F.lit(before))
    latest = stored.groupBy("board", "log_date").agg(F.max("hour").alias("hour"))
    return stored.join(F.broadcast(latest), ["board", "log_date", "hour"], "left_semi")


def _best_so_far(changes: DataFrame) -> DataFrame:
    """The best player's kills in each match after each hour that changed them; they never fall."""
    by_hour = Window.partitionBy("log_date", "match_id").orderBy("hour")
    so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.groupBy("log_date", "match_id", "hour").agg(F.max("kills").alias("best"))
            .withColumn("nb_kills", F.max("best").over(so_far).cast("double"))
            .withColumn("after", F.lead("hour").over(by_hour)))


def _as_of_each_hour(scores: DataFrame, hours: DataFrame, first: Column) -> DataFrame:
    """Every score once for each batch hour from its own to the one ``after`` which it changed."""
    valid = F.filter("hours", lambda h: (h >= F.greatest("hour", first))
                     & (F.col("after").isNull() | (h < F.col("after"))))
    return (scores.join(F.broadcast(hours), "log_date")
            .withColumn("as_of", F.explode(valid)))


def create_store(spark: SparkSession, path: str) -> None:
    """Make an empty store of totals and boards, if there is none."""
    for name, schema, parts in (("totals", _TOTALS, ("board", "log_date", "hour")),
                                ("boards", _ENTRIES, ("board", "log_date", "as_of"))):
        (spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts)
         .parquet(f"{path}/{name}"))


def add_batch(valid: DataFrame, path: str) -> None:
    """Add new valid rows to the totals in ``path`` and store the boards after each of their hours.

    ``valid`` holds all rows that were received in one UTC hour or, to catch up,
    in several; later than those added before. Ranks run from 1 per date, hour
    and board, ties in the order of match ids. The number of dates and hours in
    a batch is small, and only these reach the driver or are broadcast.
    The totals after each hour are worked out once and kept in a scratch folder
    until the boards and the latest totals are stored.
    """
    spark = valid.sparkSession
    rows = valid.withColumn("hour", F.date_trunc("hour", "received_at"))
    hours = (rows.groupBy("log_date").agg(F.sort_array(F.collect_set("hour")).alias("hours")))
    start = hours.agg(F.min(F.element_at("hours", 1))).first()[0]
    if start is None:
        return
    touched = F.broadcast(hours.select("log_date", F.element_at("hours", -1).alias("last")))
    before = _stored_totals(spark, f"{path}/totals", start).join(touched.select("log_date"), "log_date",
                                                                "left_semi")
    first, totals, boards, changed = F.lit(start), [], [], scratch_dir(spark, "hourly-changes")
    for board, keys in _KEYS.items():
        added = rows.groupBy(*keys, "hour").agg(F.count("*").alias("n"), F.sum("nb_kills").alias("kills"))
        known = before.where(F.col("board") == board).select(*added.columns)
        by_hour = Window.partitionBy(*keys).orderBy("hour")
        so_far = by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        changes = known.unionByName(added).select(
            *keys, "hour", F.sum("n").over(so_far).alias("n"), F.sum("kills").over(so_far).alias("kills"),
            F.lead("hour").over(by_hour).alias("after"))
        changes.write.parquet(f"{changed}/{board}")
        changes = spark.read.schema(changes.schema).parquet(f"{changed}/{board}")
        totals.append(changes.where("after is null").select(*keys, "n", "kills", F.lit(board).alias("board")))
        if board == "operator":
            scores, of, k = changes.withColumn("nb_kills", F.col("kills") / F.col("n")), \
                ["operator_id"], C.OPERATOR_BOARD_SIZE
        else:
            scores, of, k = _best_so_far(changes), [], C.MATCH_BOARD_SIZE
        # Scores that hold for the same hours compete everywhere, so only the best of them can be entries.
        order = [F.desc("nb_kills"), F.asc("match_id")]
        best = top_k_per_group(scores, ["log_date", *of, "hour", "after"], order, k).drop("rank")
        ranked = top_k_per_group(_as_of_each_hour(best, hours, first), ["log_date", "as_of", *of], order, k)
        boards.append(ranked.select("log_date", "as_of", *of, "rank", "match_id", "nb_kills",
                                    F.lit(board).alias("board")))
    _write(boards[0].unionByName(boards[1], allowMissingColumns=True)
           .repartition("board", "log_date", "as_of"), f"{path}/boards", "board", "log_date", "as_of")
    keep_partitions_open(spark)
    _write(totals[0].unionByName(totals[1], allowMissingColumns=True).join(touched, "log_date")
           .withColumnRenamed("last", "hour"), f"{path}/totals", "board", "log_date", "hour")
    delete_folder(spark, changed)


def read_boards(spark: SparkSession, path: str) -> DataFrame:
    """Both boards of every date as they stood after each hour that brought rows for it."""
    return spark.read.schema(_ENTRIES).parquet(f"{path}/boards").select(
        "log_date", "as_of", "board", "operator_id", "rank", "match_id", "nb_kills")


def incremental_daily_boards(spark: SparkSession, root: str) -> DataFrame:
    """Boards after each hour of the log, caught up in one batch."""
    path = scratch_dir(spark, "hourly-boards")
    create_store(spark, path)
    add_batch(load_valid_log(spark, root), path)
    return read_boards(spark, path)
