"""How players come and go: retention, players online at once, and changes of form.

Rows are added up by player and time before anything is put in order, and what
is put in order is cut into short stretches of time, so no task gets all rows
of a busy player or a busy hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def player_retention(valid: DataFrame) -> DataFrame:
    """How many of each date's new players are active on that and each later log date.

    The log is shuffled once, as one set of dates per player. The counts that
    follow have one row per pair of dates.
    """
    counts = (valid.groupBy("player_id").agg(F.collect_set("log_date").alias("dates"))
              .select(F.array_min("dates").alias("cohort_date"), F.explode("dates").alias("log_date"))
              .groupBy("log_date", "cohort_date").count())
    by_date = counts.groupBy("log_date").agg(
        F.map_from_entries(F.collect_list(F.struct("cohort_date", "count"))).alias("active"))
    newcomers = F.struct(F.col("log_date").alias("cohort_date"),
                         F.col("active")[F.col("log_date")].alias("cohort_size"))
    return (by_date.withColumn("cohort", F.collect_list(newcomers).over(Window.orderBy("log_date")))
            .withColumn("cohort", F.explode("cohort")).where("cohort.cohort_size is not null")
            .select("cohort.cohort_date", "log_date", "cohort.cohort_size",
                    F.coalesce(F.col("active")[F.col("cohort.cohort_date")], F.lit(0))
                    .alias("n_active"))
            .withColumn("retention", F.col("n_active") / F.col("cohort_size")))


def peak_concurrent_players(sessions: DataFrame) -> DataFrame:
    """The most players online at one instant of each hour, and their hours of play.

    ``sessions`` has started_at and ended_at, both instants included. Sessions
    are cut at full hours, so that hours don't depend on each other. Within an
    hour, players who come and go are added up by instant, then minute by
    minute; only the 60 sums of the minutes are put in order for a whole hour.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    hour = F.col("hour")
    pieces = sessions.select(
        start.alias("start"), end.alias("end"),
        F.explode(F.sequence(start - F.pmod(start, F.lit(MICROS_PER_HOUR)), end,
                             F.lit(MICROS_PER_HOUR))).alias("hour"))
    first = F.greatest("start", hour)
    online = F.least("end", hour + MICROS_PER_HOUR) - first
    # The last instant still counts; who plays on leaves this hour at its end.
    left = F.least(F.col("end") + 1, hour + MICROS_PER_HOUR)
    changes = (pieces.select("hour", F.inline(F.array(
        F.struct(first.alias("at"), F.lit(1).alias("change"), online.alias("online")),
        F.struct(left.alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("online")))))
        .groupBy("hour", F.floor((F.col("at") - hour) / MICROS_PER_MINUTE).alias("minute"), "at")
        .agg(F.sum("change").alias("change"), F.sum("online").alias("online")))
    within = Window.partitionBy("hour", "minute").orderBy("at")
    minutes = (changes.withColumn("players", F.sum("change").over(within)).groupBy("hour", "minute")
               .agg(F.max("players").alias("players"), F.sum("change").alias("change"),
                    F.sum("online").alias("online")))
    earlier = (Window.partitionBy("hour").orderBy("minute")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    return (minutes.withColumn("players", F.col("players") + before).groupBy("hour")
            .agg(F.max("players").alias("peak_players"), F.sum("online").alias("online"))
            .select(F.timestamp_micros("hour").alias("hour_start"), "peak_players",
                    (F.col("online") / MICROS_PER_HOUR).alias("player_hours")))


def player_form_changes(valid: DataFrame) -> DataFrame:
    """The moment that splits each player's rows into the two sides whose kill rates differ most.

    The strength of a split is n_before * n_after / (n_before + n_after) times
    the squared difference of the means; the earliest of equally strong splits
    is taken. Players whose rows all have the same time have none. A player's
    rows are summed by instant and hour. Sums over the hours before are put in
    order per player, those within an hour per player and hour, where one
    shuffle has already put the rows.
    """
    at = F.unix_micros("received_at")
    instants = (valid.select("player_id", (at - F.pmod(at, F.lit(MICROS_PER_HOUR))).alias("hour"),
                             "received_at", "nb_kills")
                .repartition("player_id", "hour")
                .groupBy("player_id", "hour", "received_at")
                .agg(F.count("*").alias("n"), F.sum("nb_kills").alias("kills")))
    earlier = (Window.partitionBy("player_id").orderBy("hour")
               .rowsBetween(Window.unboundedPreceding, -1))
    everything = Window.partitionBy("player_id")
    hours = (instants.groupBy("player_id", "hour")
             .agg(F.sum("n").alias("n_hour"), F.sum("kills").alias("kills_hour"))
             .select("player_id", "hour",
                     F.coalesce(F.sum("n_hour").over(earlier), F.lit(0)).alias("n_earlier"),
                     F.coalesce(F.sum("kills_hour").over(earlier), F.lit(0)).alias("kills_earlier"),
                     F.sum("n_hour").over(everything).alias("n_all"),
                     F.sum("kills_hour").over(everything).alias("kills_all")))
    within = (Window.partitionBy("player_id", "hour").orderBy("received_at")
              .rowsBetween(Window.unboundedPreceding, -1))
    splits = (instants.withColumn("n_within", F.coalesce(F.sum("n").over(within), F.lit(0)))
              .withColumn("kills_within", F.coalesce(F.sum("kills").over(within), F.lit(0)))
              .join(hours, ["player_id", "hour"])
              .select("player_id", "received_at", "n_all", "kills_all",
                      (F.col("n_earlier") + F.col("n_within")).alias("n_before"),
                      (F.col("kills_earlier") + F.col("kills_within")).alias("kills_before"))
              .where("n_before > 0"))
    n, n_before = F.col("n_all").cast("double"), F.col("n_before").cast("double")
    n_after = n - n_before
    kills_after = F.col("kills_all") - F.col("kills_before")
    apart = kills_after * n_before - F.col("kills_before") * n_after
    best = F.struct((apart * apart / (n * n_before * n_after)).alias("strength"),
                    (-F.unix_micros("received_at")).alias("earliest"),
                    F.col("received_at").alias("changed_at"), "n_before",
                    (F.col("n_all") - F.col("n_before")).alias("n_after"),
                    (F.col("kills_before") / n_before).alias("mean_before"),
                    (kills_after / n_after).alias("mean_after"))
    return (splits.groupBy("player_id").agg(F.max(best).alias("best"))
            .select("player_id", *(f"best.{c}" for c in (
                "changed_at", "n_before", "n_after", "mean_before", "mean_after", "strength"))))
