"""Text reports of the rolling boards.

Operator report: one line per operator, ascending id,
``operator_id|match_id:nb_kills,...`` with entries in rank order.  Match
report: one line per entry in rank order, ``match_id:nb_kills``.  Both are
written as a single text file, since they hold at most a few thousand
lines (the board sizes bound them).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from killboard.functions.text import double_text


def operator_report_lines(board: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ``value`` line per operator, with an ``order`` column to sort by.

    Boards of several dates are told apart by the columns ``by``.

    Each operator's entries are gathered with their rank and sorted, so the
    text keeps rank order; a group holds at most the board size.
    """
    entries = board.select(
        *by, "operator_id",
        F.struct(F.col("rank"),
                 F.concat(F.col("match_id"), F.lit(":"), double_text("nb_kills")).alias("e"))
        .alias("entry"))
    grouped = (entries.groupBy(*by, "operator_id")
               .agg(F.sort_array(F.collect_list("entry")).alias("es")))
    return grouped.select(
        *by, F.col("operator_id").cast("long").alias("order"),
        F.concat(F.col("operator_id").cast("string"), F.lit("|"),
                 F.array_join(F.transform("es", lambda x: x["e"]), ",")).alias("value"))


def match_report_lines(board: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ``value`` line per match board entry, ``order`` being its rank."""
    return board.select(*by, F.col("rank").cast("long").alias("order"),
                        F.concat(F.col("match_id"), F.lit(":"),
                                 F.col("nb_kills").cast("long").cast("string")).alias("value"))


def write_report(lines: DataFrame, path: str) -> None:
    """Write report lines, sorted by ``order``, as one text file under ``path``."""
    lines.orderBy("order").select("value").coalesce(1).write.mode("overwrite").text(path)


def write_dated_reports(lines: DataFrame, days: Iterable[dt.date], folder: str, name: str) -> None:
    """Write ``name_YYYYMMDD.txt`` into ``folder`` for each of ``days``.

    ``lines`` has as_of, order and value; a day without lines gets an empty
    report. A day's earlier report is replaced, other files stay. The texts
    pass through the driver one by one; the board sizes bound each.
    """
    spark = lines.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def write(day: dt.date, text: str) -> None:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}_{day:%Y%m%d}.txt")
        out = path.getFileSystem(conf).create(path, True)
        out.write(bytearray(text, "utf-8"))
        out.close()

    ordered = F.sort_array(F.collect_list(F.struct("order", "value")))
    text = F.array_join(F.transform(ordered, lambda x: F.concat(x["value"], F.lit("\n"))), "")
    left = set(days)
    for row in lines.groupBy("as_of").agg(text.alias("text")).toLocalIterator():
        write(row.as_of, row.text)
        left.discard(row.as_of)
    for day in left:
        write(day, "")


def read_report(spark: SparkSession, path: str) -> list[str]:
    """The report's lines, in file order (a report is a few thousand lines at most)."""
    return [r.value for r in spark.read.text(path).collect()]
