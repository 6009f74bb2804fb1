"""Comma-separated text files: the daily log files and board exports.

Log files are headerless, four fields a line, one folder per log date.
Nulls are written as empty fields and empty strings as ``""``, so the two
stay apart; fields holding a comma, quote or line break are quoted with
doubled quotes inside.  Whitespace is written as is: Spark trims it on
write by default, which would change padded ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from killboard import config as C
from killboard.functions.text import double_text
from killboard.session import keep_partitions_open
from killboard.sources.files import rename_partition_files

_LOG_CSV_COMMON = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LOG_CSV_WRITE = {**_LOG_CSV_COMMON, "emptyValue": '""'}
# Only a line feed ends a line: a reader left to guess would take a carriage return in an id.
_LOG_CSV_READ = {**_LOG_CSV_COMMON, "multiLine": "true", "lineSep": "\n"}


def write_log_csv(log: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the log's four fields as headerless CSV, one folder per log date.

    ``mode`` is ``overwrite`` (replace) or ``append``; missing folders are
    created.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    keep_partitions_open(log.sparkSession)
    (log.select(*C.LOG_COLUMNS, "log_date")
     .write.mode(mode).options(**_LOG_CSV_WRITE).partitionBy("log_date").csv(path))


def read_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read log files written by :func:`write_log_csv` with the declared schema.

    The log date comes from each folder name.  Records may span lines only
    inside quotes, which is why the reader runs in multi-line mode.  A quoted
    empty field is an empty string and an unquoted one is null; the reader
    first turns the former into a marker that is drawn anew for each call.
    """
    marker = uuid.uuid4().hex
    schema = T.StructType(C.LOG_LINE_SCHEMA.fields + [T.StructField("log_date", T.DateType())])
    df = spark.read.schema(schema).options(**_LOG_CSV_READ, emptyValue=marker).csv(path)

    def restore(c: str):
        return F.when(F.col(c) == marker, F.lit("")).otherwise(F.col(c)).alias(c)
    return df.select("log_date", restore("player_id"), restore("match_id"), "operator_id",
                     "nb_kills")


# Columns of each stored board's CSV file, in file order.
_BOARD_CSV_SCHEMAS = {
    "operator": T.StructType([
        T.StructField("operator_id", T.ShortType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("nb_kills", T.DoubleType()),
    ]),
    "match": T.StructType([
        T.StructField("match_id", T.StringType()),
        T.StructField("nb_kills", T.LongType()),
    ]),
}


def write_daily_board_csvs(spark: SparkSession, boards: DataFrame, path: str,
                           board: str = "operator") -> None:
    """One headered ``YYYYMMDD.csv`` file per board date under ``path``.

    Spark writes one part file per date (each date's board is one task,
    a few thousand rows), then each part file is renamed to its date's
    name; only the staging folder this call made is removed afterwards.
    Operator scores are written as the shortest decimal that reads back to
    the same double; match scores as integers.
    """
    staged = f"{path.rstrip('/')}/_staging"
    if board == "operator":
        cols = [F.col("operator_id").cast("string").alias("operator_id"), "match_id",
                double_text("nb_kills").alias("nb_kills")]
        order = ["operator_id", F.desc("nb_kills")]
    else:
        cols = ["match_id", F.col("nb_kills").cast("long").cast("string").alias("nb_kills")]
        order = [F.desc(F.col("nb_kills").cast("long"))]
    (boards.select(F.date_format("board_date", "yyyyMMdd").alias("day"), *cols)
     .repartition("day").sortWithinPartitions(*order)
     .write.mode("overwrite").option("header", "true").partitionBy("day").csv(staged))
    rename_partition_files(spark, staged, "day", path, lambda day: f"{day}.csv")


def read_daily_board_csvs(spark: SparkSession, path: str, board: str = "operator") -> DataFrame:
    """Read ``YYYYMMDD.csv`` board files with a declared schema; the date comes
    from each file's name, and a header that does not match the schema fails."""
    schema = _BOARD_CSV_SCHEMAS[board]
    df = (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
          .option("pathGlobFilter", "*.csv").csv(path))
    day = F.regexp_extract(F.col("_metadata.file_name"), r"^(\d{8})", 1)
    return df.select(F.to_date(day, "yyyyMMdd").alias("board_date"), *schema.fieldNames())
