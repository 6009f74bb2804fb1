"""Live counts, boards and match scores of a log that streams in.

Counts by hour or by date have few keys, so Spark's own streaming state keeps
them. Match scores need sums by match and player, whose number nothing bounds;
each micro-batch stores its own sums, and readers add them up. Boards come from
the ingested table, for the dates that received rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from killboard import config as C
from killboard.functions import validation as V
from killboard.plans.boards import store_daily_boards
from killboard.sources.board_store import BoardStore
from killboard.streaming.ingest import read_ingested

_SUMS = "match_id string, player_id string, n bigint, kills bigint, last timestamp, batch_id bigint"


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hourly_kill_counts(stream: DataFrame, rules: C.Rules) -> DataFrame:
    """Valid rows and their kills per UTC clock hour of arrival and operator."""
    return (stream.where(V.is_valid(rules))
            .groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "operator_id")
            .agg(F.count("*").alias("n_rows"), F.sum("nb_kills").alias("total_kills")))


def daily_ingest_counts(stream: DataFrame, rules: C.Rules) -> DataFrame:
    """All rows, valid rows and the latest arrival per log date."""
    return stream.groupBy("log_date").agg(
        F.count("*").alias("raw_rows"), F.count_if(V.is_valid(rules)).alias("valid_rows"),
        F.max("received_at").alias("last_received_at"))


def start_counts(counts: DataFrame, table: str, checkpoint: str, available_now: bool = True,
                 name: str | None = None) -> StreamingQuery:
    """Append the counts that each micro-batch changed to ``table``, with the batch's number.

    ``counts`` is a streaming aggregate without a watermark, so no row comes
    too late. A batch repeated after a failure appends equal rows again, which
    ``read_counts`` tolerates.
    """
    spark = counts.sparkSession
    (spark.createDataFrame([], counts.schema).withColumn("batch_id", F.lit(0).cast("bigint"))
     .write.mode("ignore").parquet(table))  # readable before the first rows arrive

    def append(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(table))

    return _start(counts.writeStream.outputMode("update").foreachBatch(append), checkpoint,
                  available_now, name)


def read_counts(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest counts of each key that ``start_counts`` has written."""
    rows = spark.read.parquet(table)
    counts = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct(*counts), "batch_id").alias("latest"))
            .select(*keys, "latest.*"))


def start_boards(spark: SparkSession, table: str, store: BoardStore, checkpoint: str,
                 available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Keep both boards of each log date current while an ingest job fills ``table``.

    A micro-batch only tells which dates have new rows. Their boards are
    computed from all rows ingested so far and replace the stored ones, so
    late rows count and a repeated batch changes nothing.
    """
    added = spark.readStream.schema(C.MATCH_LOG_SCHEMA).parquet(table).select("log_date")

    def refresh(batch: DataFrame, _: int) -> None:
        days = [r.log_date for r in batch.distinct().collect()]
        if days:
            rows = read_ingested(spark, table).where(F.col("log_date").isin(days))
            store_daily_boards(store, rows, days)

    return _start(added.writeStream.foreachBatch(refresh), checkpoint, available_now, name)


def _player_sums(valid: DataFrame) -> DataFrame:
    return valid.groupBy("match_id", "player_id").agg(
        F.count("*").alias("n"), F.sum("nb_kills").alias("kills"),
        F.max("received_at").alias("last"))


def _scores(players: DataFrame) -> DataFrame:
    return players.groupBy("match_id").agg(
        F.sum("n").alias("n_rows"), F.max("kills").alias("best_player_kills"),
        F.sum("kills").alias("total_kills"), F.max("last").alias("last_received_at"))


def match_scores(valid: DataFrame) -> DataFrame:
    """Per match: rows, the best player's kills, all kills and the latest arrival."""
    return _scores(_player_sums(valid))


def start_match_scores(stream: DataFrame, rules: C.Rules, table: str, checkpoint: str,
                       available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Add each micro-batch's sums by match and player to ``table``.

    A batch costs what its own rows cost: it reads no earlier rows and keeps no
    state. Its sums are stored under its number, so a batch repeated after a
    failure replaces them.
    """
    (stream.sparkSession.createDataFrame([], _SUMS).write.mode("ignore").partitionBy("batch_id")
     .parquet(table))  # readable before the first rows arrive

    def add(batch: DataFrame, batch_id: int) -> None:
        (_player_sums(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(table))

    return _start(stream.where(V.is_valid(rules)).writeStream.foreachBatch(add), checkpoint,
                  available_now, name)


def read_match_scores(spark: SparkSession, table: str) -> DataFrame:
    """Scores as ``match_scores`` gives them, of all rows that ``start_match_scores`` has seen."""
    return _scores(spark.read.schema(_SUMS).parquet(table).groupBy("match_id", "player_id").agg(
        F.sum("n").alias("n"), F.sum("kills").alias("kills"), F.max("last").alias("last")))
