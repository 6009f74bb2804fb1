"""Find blocks of raw log lines that another file has already delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from killboard.session import scratch_dir

#: Lines in a row that make a repeat; fewer are common by chance.
MIN_LINES = 10
#: Neighbouring lines that are looked at together, whatever the length of a file.
STRETCH = 10_000


def _number_lines(lines: DataFrame, at: str) -> DataFrame:
    """Lines as hashes with their place in the order of all files and lines.

    Ranges of lines are counted first; only these counts, one for each task,
    are put in order by a single one.
    """
    spark = lines.sparkSession
    (lines.select("file_name", "line_no", F.xxhash64(F.regexp_replace("line", "\r\\z", "")).alias("h"))
     .repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no")
     .withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{at}/lines"))
    stored = spark.read.parquet(f"{at}/lines").withColumn("part", F.shiftright("id", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.col("offset") + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(F.broadcast(offsets), "part").select("file_name", "line_no", "h",
                                                            place.alias("place"))


def _runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Spans (first, last) of the same keys joined where they overlap or touch."""
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (spans.withColumn("new", new).withColumn("run", F.sum("new").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def resent_line_blocks(lines: DataFrame, min_lines: int = MIN_LINES, stretch: int = STRETCH
                       ) -> DataFrame:
    """Unbroken runs of lines that a file with an earlier name holds as well.

    ``lines`` has file_name, line_no and line. One trailing carriage return is
    not part of a line; blank lines count. A line is re-sent if it lies in
    ``min_lines`` lines in a row that an earlier file has in a row too; repeats
    within one file don't count. Returns file_name, first_line_no, last_line_no
    and n_lines of each run.

    Lines are compared through hashes of all their windows. A long file is
    dealt to stretches, each with the first lines of the next one.
    """
    at = scratch_dir(lines.sparkSession, "resent-lines")
    _number_lines(lines, at).write.parquet(f"{at}/numbered")
    numbered = lines.sparkSession.read.parquet(f"{at}/numbered")
    part = F.floor(F.col("place") / stretch)
    early = F.col("place") - part * stretch < min_lines - 1
    own = numbered.withColumn("stretch", F.explode(
        F.when(early, F.array(part, part - 1)).otherwise(F.array(part))))
    order = Window.partitionBy("file_name", "stretch").orderBy("place")
    hashes = [F.lead("h", k).over(order) for k in range(min_lines)]
    windows = (own.withColumn("end", F.lead("place", min_lines - 1).over(order))
               .withColumn("window", F.struct(F.xxhash64(*hashes), F.xxhash64(F.lit(1), *hashes)))
               .where(F.col("end").isNotNull() & (part == F.col("stretch")))
               .select("file_name", "stretch", "window", F.col("place").alias("first"),
                       F.col("end").alias("last")))
    seen = (windows.groupBy("window").agg(F.min("file_name").alias("earliest"),
                                          F.max("file_name").alias("latest"))
            .where("earliest < latest").select("window", "earliest"))
    resent = windows.join(seen, "window").where("file_name > earliest")
    runs = _runs(_runs(resent, ["file_name", "stretch"]).drop("run"), ["file_name"])
    for end in ("first", "last"):
        runs = runs.join(numbered.select(F.col("place").alias(end), F.col("line_no").alias(f"{end}_line_no")),
                         end)
    return runs.select("file_name", "first_line_no", "last_line_no",
                       (F.col("last") - F.col("first") + 1).alias("n_lines"))
