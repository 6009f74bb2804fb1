"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killboard.session import scratch_dir
from killboard.sources.files import delete_folder


def _only_stars(links: DataFrame) -> bool:
    """Whether each id is either the lowest of its links or has one link, to such an id."""
    ends = (links.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(links.select("low", F.lit(0), F.lit(1))))
    return not (ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
                .agg(F.max((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))).first()[0])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns id and component.

    ``links`` has two columns of ids; their order, repeats and links of an id
    to itself don't matter. Each pass ties every id's neighbours to the lowest
    of them, first the higher ones, then the lower ones, until only stars are
    left (large-star, small-star); links that already are stars need no pass.
    Minima are aggregated before the shuffle and Spark splits the joins on ids
    with very many links. Each pass is written to a scratch folder and read
    again, which cuts the lineage and tells Spark how large the links are: a
    checkpoint keeps the estimate, a product of all joined sizes, whose digits
    multiply with each pass until they fill the driver's memory. Spark deletes a
    pass's shuffle files only when the driver's JVM collects its garbage; short
    passes seldom make it do so, and are followed by a call for it.
    """
    spark = links.sparkSession
    folder, n = scratch_dir(spark, "components"), 0

    def stored(rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{n}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{n}")

    a, b = links.columns
    links = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct())
    while not _only_stars(links):
        both = links.select("high", "low").union(links.select("low", "high")).toDF("id", "near")
        least = both.groupBy("id").agg(F.min("near").alias("least"))
        large = (both.where("near > id").join(least, "id")
                 .select(F.col("near").alias("high"), F.least("id", "least").alias("low"))
                 .distinct())
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        pairs = large.join(least, "high")
        n += 1
        links = stored(pairs.where("low > least").select(F.col("low").alias("high"),
                                                         F.col("least").alias("low"))
                       .union(least.select("high", F.col("least").alias("low"))).distinct())
        delete_folder(spark, f"{folder}/{n - 1}")
        del both, least, large, pairs
        spark.sparkContext._jvm.System.gc()
    return links.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
