"""Getting logs in and out: raw lines to the log table, quarantine, exports, shards.

Every writer takes its destination folder; the ``*_job`` functions of
(session, table folder) write under a fresh folder of the session's shared
checkpoint location and return the rows read back from what they wrote,
so the result proves the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from killboard import config as C
from killboard.functions import lines as LN
from killboard.functions import validation as V
from killboard.operators.validation import validate_log
from killboard.session import scratch_dir
from killboard.sources import csv_files
from killboard.sources import tables as T

_PARSED_LOG_SCHEMA = Ty.StructType(C.LOG_LINE_SCHEMA.fields +
                                   [Ty.StructField("log_date", Ty.DateType())])
_SHARD_SCHEMA = Ty.StructType(C.MATCH_LOG_SCHEMA.fields[:5] +
                              [Ty.StructField("match_prefix", Ty.StringType())])


def read_raw_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of raw daily log files on disk as (file_name, line).

    Lines split on ``\\n`` only, so a carriage return stays at the end of
    its line for the parser to drop.
    """
    return (spark.read.option("lineSep", "\n").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def parsed_valid_log(lines: DataFrame, rules: C.Rules) -> DataFrame:
    """Valid typed log rows of raw lines (file_name, line)."""
    return LN.valid_log_rows(LN.parse_lines(lines), rules)


def write_log_table(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write log rows as a Parquet table partitioned by ``log_date``."""
    rows.hint("rebalance", "log_date").write.mode(mode).partitionBy("log_date").parquet(path)


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a log table written by :func:`write_log_table`."""
    return (spark.read.schema(_PARSED_LOG_SCHEMA).parquet(path)
            .select("log_date", *C.LOG_COLUMNS))


def raw_line_rejects(lines: DataFrame, rules: C.Rules) -> DataFrame:
    """Lines that give no valid row, with the first reason."""
    return (LN.parse_lines(lines).withColumn("reason", LN.reject_reason(rules))
            .where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason"))


def write_quarantine(log: DataFrame, rules: C.Rules, path: str) -> None:
    """Split the log into a clean table and a quarantine in one pass.

    Both are partitions of one write, ``part=clean`` and
    ``part=quarantine``, each by log date; the quarantine keeps the first
    failed rule as ``reason``.  A part without rows has no folder.
    """
    tagged = (log.withColumn("reason", V.first_failed_rule(rules))
              .withColumn("part", F.when(F.col("reason").isNull(), "clean")
                          .otherwise("quarantine")))
    (tagged.hint("rebalance", "part", "log_date").write.mode("overwrite")
     .partitionBy("part", "log_date").parquet(path))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined rows written by :func:`write_quarantine`, none if all were clean."""
    columns = [*C.MATCH_LOG_SCHEMA.fields, Ty.StructField("reason", Ty.StringType())]
    schema = Ty.StructType([*columns, Ty.StructField("part", Ty.StringType())])
    return (spark.read.schema(schema).parquet(path).where(F.col("part") == "quarantine")
            .select(*[f.name for f in columns]))


def shard_by_match_prefix(valid: DataFrame, path: str, n: int = 3) -> None:
    """Lay out the valid log in folders by the first ``n`` characters of ``match_id``.

    All rows of a match share a prefix, so each match lies wholly in one
    shard.  The ``rebalance`` hint clusters rows by prefix so each folder
    gets few files, and lets AQE split a prefix too large for one task
    (a hot match) and merge small ones.
    """
    (valid.withColumn("match_prefix", F.substring("match_id", 1, n))
     .hint("rebalance", "match_prefix")
     .select(*C.LOG_COLUMNS, "log_date", "match_prefix")
     .write.mode("overwrite").partitionBy("match_prefix").parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read shards back; the declared schema keeps prefixes such as ``007`` as text."""
    return (spark.read.schema(_SHARD_SCHEMA).parquet(path)
            .select("match_prefix", *C.LOG_COLUMNS, "log_date"))


# Jobs of (session, table folder).

def scan_match_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse raw log lines, keep valid rows, store them by log date, read back."""
    rules = T.load_rules(spark, root)
    out = scratch_dir(spark, "scanned-log")
    write_log_table(parsed_valid_log(T.read_log_lines(spark, root), rules), out,
                    mode="overwrite")
    return read_log_table(spark, out)


def raw_line_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that give no valid row, with the first reason."""
    return raw_line_rejects(T.read_log_lines(spark, root), T.load_rules(spark, root))


def quarantine_invalid_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Write clean and quarantined rows; return the quarantine read back."""
    rules = T.load_rules(spark, root)
    out = scratch_dir(spark, "quarantine")
    write_quarantine(T.read_match_log(spark, root), rules, out)
    return read_quarantine(spark, out)


def export_match_log_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write every log row as headerless CSV by log date and read it back."""
    out = scratch_dir(spark, "log-csv")
    csv_files.write_log_csv(T.read_match_log(spark, root), out, mode="overwrite")
    return csv_files.read_log_csv(spark, out)


def shard_log_by_match_prefix_job(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Shard the valid log by match-id prefix and read the layout back."""
    out = scratch_dir(spark, "shards")
    valid = validate_log(T.read_match_log(spark, root), T.load_rules(spark, root))
    shard_by_match_prefix(valid, out, n)
    return read_shards(spark, out)
