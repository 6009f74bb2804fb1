"""Data-quality reports over the raw log: rule failures, repeats, unknown ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killboard.config import Rules
from killboard.functions import validation as V
from killboard.operators.synthetic import ROWS_PER_BUCKET, bucket_count, hash_range, order_hash

ROW_FIELDS = ("player_id", "match_id", "operator_id", "nb_kills", "log_date", "received_at")
# Rows that one task groups at most, about.
_ROWS_PER_TASK = 1_000_000


def invalid_rows_by_kind(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rows failing each rule, per log date, each rule tested on its own."""
    fails = V.rule_failures(rules)
    per_day = raw.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(cond).alias(name) for name, cond in fails.items()])
    rows = per_day.select("log_date", "total_rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("failing_rows"))
        for name in V.RULE_ORDER])).alias("r"))
    return (rows.where(F.col("r.failing_rows") > 0)
            .select("log_date", "r.rule", F.col("r.failing_rows").cast("long").alias("failing_rows"),
                    F.col("total_rows").cast("long").alias("total_rows")))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """Each distinct row of the log with its number of copies.

    Grouping keeps nulls equal to nulls.  Rows are dealt out by ranges of
    their hashes and grouped afterwards, in tasks of bounded size: a task that
    groups them where it reads them would keep nearly all its rows in memory.
    Only ranges with far more rows than others, which hold large groups of
    copies, are grouped before the exchange as well, so even a group of copies
    holding a large share of the log moves as a few rows.
    """
    n_rows = raw.count()
    rows = raw.select(*ROW_FIELDS, hash_range(order_hash(0, ROW_FIELDS), bucket_count(n_rows))
                      .alias("_bucket"))
    crowded = F.broadcast(rows.groupBy("_bucket").count()
                          .where(F.col("count") > 2 * ROWS_PER_BUCKET).select("_bucket"))
    tasks = n_rows // _ROWS_PER_TASK
    more = tasks > int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (rows.join(crowded, "_bucket", "left_anti")
             .repartition(*([tasks] if more else []), "_bucket"))
    copies = F.count(F.lit(1)).alias("copies")
    return (dealt.groupBy("_bucket", *ROW_FIELDS).agg(copies).drop("_bucket").unionByName(
        rows.join(crowded, "_bucket", "left_semi").groupBy(*ROW_FIELDS).agg(copies)))


def duplicate_rows_by_match(raw: DataFrame) -> DataFrame:
    """Per (log date, match) with repeats: rows, distinct rows, extra copies."""
    per_group = distinct_rows(raw).groupBy("log_date", "match_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"))
    return (per_group.withColumn("n_extra", F.col("n_rows") - F.col("n_distinct"))
            .where(F.col("n_extra") > 0))


def daily_ingest_quality(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """One quality row per daily file: raw, valid, invalid, repeats, distinct ids."""
    valid = V.is_valid(rules)
    per_day = raw.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.col("match_id"))).alias("n_matches"),
        F.count_distinct(F.when(valid, F.col("player_id"))).alias("n_players"))
    distinct = distinct_rows(raw).groupBy(F.col("log_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_distinct"))
    return per_day.join(distinct, F.col("log_date").eqNullSafe(F.col("day"))).select(
        "log_date", "raw_rows", "valid_rows",
        (F.col("raw_rows") - F.col("valid_rows")).alias("invalid_rows"),
        (F.col("raw_rows") - F.col("n_distinct")).alias("extra_copies"),
        "n_matches", "n_players")


def unknown_operator_ids(raw: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Operator ids outside the catalogue: how often, first and last log date."""
    unknown = raw.where(F.col("operator_id").isNotNull() & ~V.known_operator(rules))
    return unknown.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"))
