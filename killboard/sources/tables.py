"""Readers of the stored tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killboard import config as C


def table_path(root: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_match_log(spark: SparkSession, root: str) -> DataFrame:
    """The match log, typed as declared (``player_id`` … ``received_at``)."""
    return spark.read.schema(C.MATCH_LOG_SCHEMA).parquet(table_path(root, "match_log"))


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw text lines of the daily log files, one row per line."""
    return spark.read.schema(C.RAW_LINES_SCHEMA).parquet(table_path(root, "log_lines"))


def read_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The operator catalogue: id, name, side and release date."""
    return spark.read.schema(C.CATALOGUE_SCHEMA).parquet(table_path(root, "operator_catalogue"))


def read_operator_board_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily operator boards, every stored version."""
    return spark.read.schema(C.OPERATOR_BOARD_SCHEMA).parquet(
        table_path(root, "operator_board_history"))


def read_match_board_history(spark: SparkSession, root: str) -> DataFrame:
    """Stored daily match boards, every stored version."""
    return spark.read.schema(C.MATCH_BOARD_SCHEMA).parquet(table_path(root, "match_board_history"))


def catalogue_rules(catalogue: DataFrame) -> C.Rules:
    """Validity rules whose operator list is the catalogue's ids.

    The log stores an operator in 16 bits, so only ids in that range can
    match: at most 65,536, whatever the catalogue holds.  They become a
    literal ``IN`` list, which Spark turns into an ``InSet`` pushed to the scan.
    """
    ids = catalogue.select(F.col("operator_id").cast("int").alias("operator_id")) \
        .where(F.col("operator_id").between(-2 ** 15, 2 ** 15 - 1)).distinct().collect()
    return C.Rules(operator_ids=tuple(sorted(r.operator_id for r in ids)))


def load_rules(spark: SparkSession, root: str) -> C.Rules:
    """Validity rules whose operator list comes from the catalogue table."""
    return catalogue_rules(read_catalogue(spark, root))
