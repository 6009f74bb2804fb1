"""Streaming ingest of log rows and raw log files into the date-partitioned log table.

Both jobs use Spark's file sink: it commits each micro-batch's files in
its metadata log together with the checkpointed source offsets, so a
restart from the checkpoint neither loses nor repeats rows, and late rows
land in the partition of their own ``log_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from killboard import config as C
from killboard.functions import lines as LN
from killboard.operators.validation import validate_log
from killboard.session import keep_partitions_open


def read_log_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Parquet files of log rows landing in a folder or its subfolders, oldest first."""
    reader = spark.readStream.schema(C.MATCH_LOG_SCHEMA).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def read_raw_lines_stream(spark: SparkSession, landing: str,
                          max_files: int | None = None) -> DataFrame:
    """Raw text log files landing in a folder, as (file_name, line) rows.

    Lines split on ``\\n`` only, so a trailing carriage return reaches the
    parser, which drops it.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (reader.text(landing)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")))


def _start(rows: DataFrame, table: str, checkpoint: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("log_date"))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    keep_partitions_open(rows.sparkSession)
    return writer.start(table)


def start_log_ingest(stream: DataFrame, rules: C.Rules, table: str, checkpoint: str,
                     available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Validate streamed log rows and append the valid ones to ``table``."""
    return _start(validate_log(stream, rules), table, checkpoint, available_now, name)


def start_raw_lines_ingest(stream: DataFrame, rules: C.Rules, table: str, checkpoint: str,
                           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Parse streamed raw lines, keep valid rows and append them to ``table``."""
    rows = LN.valid_log_rows(LN.parse_lines(stream), rules)
    return _start(rows, table, checkpoint, available_now, name)


def read_ingested(spark: SparkSession, table: str, raw_lines: bool = False) -> DataFrame:
    """The table written by an ingest job.

    Reading the folder through the file sink's metadata log returns only
    committed files. With the declared schema, a table that has no valid row
    yet reads as empty.
    """
    fields = [C.MATCH_LOG_SCHEMA["log_date"], *C.LOG_LINE_SCHEMA.fields] if raw_lines \
        else C.MATCH_LOG_SCHEMA.fields
    return spark.read.schema(StructType(fields)).parquet(table).select(*(f.name for f in fields))
