"""Kill ratings of operators and players, each freed from the other's influence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from killboard.session import scratch_dir

#: Rows of average play that each player is credited with.
PENALTY = 10.0
#: The solver stops when the equations hold to this share of their right side.
TOLERANCE = 1e-12


def _operator_sums(players: DataFrame, size: int, penalty: float,
                   values: np.ndarray | None = None) -> np.ndarray:
    """For each operator, the sum over players of their rows with it times their own effect.

    A player's effect is the penalised mean of their kills or, given ``values``
    of the operators, of these over the player's rows. Each task returns one
    number per operator.
    """
    kind = StructType.fromDDL("i int, x double")

    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            lists = batch.column("rows")
            cells = lists.flatten()
            i, n = (cells.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            player = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            count = np.bincount(player, n, len(lists))
            own = (batch.column("kills").to_numpy().astype(float) if values is None
                   else np.bincount(player, n * values[i], len(lists)))
            total += np.bincount(i, n * (own / (count + penalty))[player], size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), pa.array(total)],
                                         schema=to_arrow_schema(kind))

    out = np.zeros(size)
    for i, x in players.select("rows", "kills").mapInArrow(run, kind).groupBy("i").agg(
            F.sum("x")).collect():
        out[i] = x
    return out


def _solve(players: DataFrame, rows: np.ndarray, kills: np.ndarray, penalty: float) -> np.ndarray:
    """Operator values that minimise the squared errors, by conjugate gradients.

    The players' effects follow from the operators' and are eliminated, which
    leaves one equation per operator. Each step takes one pass over the players.
    """
    size = len(rows)
    left = kills - _operator_sums(players, size, penalty)
    goal = TOLERANCE * np.linalg.norm(kills / np.sqrt(rows))
    x = np.zeros(size)
    scaled = left / rows
    direction, error = scaled, left @ scaled
    for _ in range(100 + 2 * size):
        if error <= goal ** 2:
            return x
        image = rows * direction - _operator_sums(players, size, penalty, direction)
        step = error / (direction @ image)
        x = x + step * direction
        left = left - step * image
        scaled = left / rows
        before, error = error, left @ scaled
        direction = scaled + error / before * direction
    raise ArithmeticError("the ratings did not converge")


def player_operator_ratings(valid: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Kills per row of each operator with an average player, and of each player on an average operator.

    An operator's value o and a player's p minimise the sum of
    (nb_kills - o - p) squared over all rows, plus ``penalty`` (above 0) times
    the sum of the players' p squared. Returns kind (operator or player), id,
    n_rows, mean_kills and adjusted_kills: o, or p plus the mean of all o.

    The log is read once, into a row for each player and operator. Only
    figures of operators, of which the log can hold 65,536, reach the driver.
    """
    spark = valid.sparkSession
    at = scratch_dir(spark, "ratings")
    (valid.groupBy("player_id", "operator_id")
     .agg(F.count("*").alias("n"), F.sum("nb_kills").alias("kills")).write.parquet(f"{at}/cells"))
    cells = spark.read.parquet(f"{at}/cells")
    found = sorted(map(tuple, cells.groupBy("operator_id").agg(F.sum("n"), F.sum("kills")).collect()))
    kind = "kind string, id string, n_rows bigint, mean_kills double, adjusted_kills double"
    if not found:
        return spark.createDataFrame([], kind)
    ids, rows, kills = zip(*found)
    numbers = F.broadcast(spark.createDataFrame(list(zip(ids, range(len(ids)))),
                                                "operator_id smallint, i int"))
    (cells.join(numbers, "operator_id").groupBy("player_id")
     .agg(F.collect_list(F.struct("i", F.col("n").cast("double"))).alias("rows"),
          F.sum("kills").alias("kills")).write.parquet(f"{at}/players"))
    values = _solve(spark.read.parquet(f"{at}/players"), np.array(rows, float),
                    np.array(kills, float), penalty)
    values = list(zip(ids, rows, kills, values.tolist()))
    mean = sum(v for *_, v in values) / len(values)
    operators = spark.createDataFrame(
        [("operator", str(i), n, k / n, v) for i, n, k, v in values], kind)
    effects = F.broadcast(spark.createDataFrame([(i, v) for i, _, _, v in values],
                                                "operator_id smallint, o double"))
    n, total = F.sum("n"), F.sum("kills")
    players = cells.join(effects, "operator_id").groupBy(F.col("player_id").alias("id")).agg(
        n.alias("n_rows"), (total / n).alias("mean_kills"),
        ((total - F.sum(F.col("n") * F.col("o"))) / (n + penalty) + mean).alias("adjusted_kills"))
    return operators.unionByName(players.withColumn("kind", F.lit("player")))
