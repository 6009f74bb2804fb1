"""Sample documents so that several marginals of the token mix meet targets.

Iterative proportional fitting rakes the tokens of each combination of values
(say source, language and topic) until the sums by each column match its
target shares; documents are then drawn as often as follows from these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from killboard.session import checkpoint_root, scratch_dir

#: Raking ends once a pass over all columns changes no cell's share by more than this part of it.
TOLERANCE = 1e-3
#: Passes after which it ends in any case: some targets can't all be met by the cells there are.
ROUNDS = 100
SEED = 42


def count_tokens(text: Column) -> Column:
    """Words of a text, by its blanks; none for null."""
    blanks = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return F.coalesce(F.when(F.length(text) > 0, blanks + 1), F.lit(0)).cast("bigint")


def coarse_topic(text: Column) -> Column:
    """What a text mainly consists of, told by its marks.

    ``table`` (cells between bars), ``symbols`` (runs of them after words),
    ``shouting`` or ``prose``, which also stands for null and empty texts.
    """
    return (F.when(text.contains(" | "), "table")
            .when(text.rlike(r"[$%&*#]{3}"), "symbols")
            .when(text.contains("!!"), "shouting")
            .otherwise("prose"))


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares for ``column``: its token shares, evened out by a power under 1."""
    sums = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("share"))
    return sums.withColumn("share", F.col("share") / F.sum("share").over(Window.partitionBy()))


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = ROUNDS,
         tolerance: float = TOLERANCE) -> DataFrame:
    """Shares of the mix for each cell.

    ``cells`` has one row per combination of values and its ``tokens``;
    ``targets`` gives for each column a table of its values (never null) and
    their ``share``. Adds ``share``, which sums to 1. Values without a target
    get none, targets without tokens are left out. Passes are repeated until
    the shares have settled. Each ends in a checkpoint, which keeps the plan short.
    """
    checkpoint_root(cells.sparkSession)
    out = cells.where("tokens > 0").withColumn("share", F.col("tokens").cast("double"))
    for column, target in targets.items():
        out = out.join(target.withColumnRenamed("share", f"to_{column}"), column)
    for _ in range(rounds):
        out = out.withColumn("before", F.col("share"))
        for column in targets:
            out = out.withColumn("share", F.col("share") * F.col(f"to_{column}")
                                 / F.sum("share").over(Window.partitionBy(column)))
        out = out.checkpoint()
        moved = F.abs(F.col("share") - F.col("before")) > tolerance * F.col("before")
        if not out.agg(F.max(moved)).first()[0]:
            break
    return (out.withColumn("share", F.col("share") / F.sum("share").over(Window.partitionBy()))
            .drop("before", *(f"to_{c}" for c in targets)))


def copies(doc_id: Column, probability: Column, seed: int = SEED) -> Column:
    """How often a document stands in the mix: ``probability`` times on average.

    The draw depends on the id and ``seed`` alone.
    """
    draw = F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return F.ceil(probability - draw).cast("int")


def sample_mixture(docs: DataFrame, columns: list[str], powers: dict[str, float],
                   seed: int = SEED, share: float | None = None) -> DataFrame:
    """Mark the documents that make up the calibrated mix.

    ``docs`` has doc_id, tokens and the ``columns`` to balance; null counts as
    a value of its own. Returns ``docs`` with ``probability`` and ``sampled``,
    in place of any columns that had these names.
    The expected marginals equal the targets. Documents without tokens are
    never drawn.

    ``share`` is the expected size of the mix, as a share of all tokens. Cells
    that the mix wants more of than there is have a ``probability`` above 1:
    their documents are to be repeated, as often as ``copies`` tells. A rare
    value thus changes little but its own share. Without ``share``, the mix is
    the largest that repeats no document, which one rare value can make small.

    Only sums by cell are raked; there are at most as many cells as
    combinations of values. They are written down first, so Spark knows their
    size and sends them to the documents if they are few.
    """
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"key_{c}") for c in columns]
    spark = docs.sparkSession
    at = scratch_dir(spark, "mixture")
    docs.groupBy(*keys).agg(F.sum("tokens").alias("tokens")).write.parquet(f"{at}/cells")
    cells = spark.read.parquet(f"{at}/cells")
    targets = {f"key_{c}": tempered_shares(cells, f"key_{c}", powers[c]) for c in columns}
    rate, every = F.col("share") / F.col("tokens"), Window.partitionBy()
    once = F.max(rate).over(every) if share is None else 1 / (share * F.sum("tokens").over(every))
    (rake(cells, targets)
     .select(*(f"key_{c}" for c in columns),
             (rate / once).alias("probability"))
     .write.parquet(f"{at}/rates"))
    rates = spark.read.parquet(f"{at}/rates")
    same = [F.coalesce(F.col(f"doc.{c}").cast("string"), F.lit("")) == F.col(f"rate.key_{c}")
            for c in columns]
    return (docs.drop("probability", "sampled").alias("doc").join(rates.alias("rate"), same, "left")
            .select("doc.*", "rate.probability")
            .withColumn("probability",
                        F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0))
            .withColumn("sampled", copies(F.col("doc_id"), F.col("probability"), seed) > 0))
