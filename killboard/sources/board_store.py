"""The store of daily boards: one Parquet table per board, partitioned by date.

Each ``board_date=D`` folder holds the current version of that day's board
and nothing else.  Storing a day replaces its folder, so a rerun leaves one
version, other days are untouched, and readers prune to the days they ask
for.  A day reprocessed with no valid rows becomes an empty folder: an
empty board, not the old one.

History tables that keep several versions per day (told apart by
``stored_at``) are resolved to their current version with
:func:`current_versions` before they seed a store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from killboard import config as C

OPERATOR = "operator"
MATCH = "match"
_SCHEMAS = {OPERATOR: C.OPERATOR_BOARD_SCHEMA, MATCH: C.MATCH_BOARD_SCHEMA}


def current_versions(history: DataFrame) -> DataFrame:
    """Rows of each board date's latest ``stored_at`` version only.

    The window runs per date over that date's few thousand stored rows;
    older versions leave no trace even where the latest lacks an entry.
    """
    w = Window.partitionBy("board_date")
    return (history.withColumn("_latest", F.max("stored_at").over(w))
            .where(F.col("stored_at") == F.col("_latest")).drop("_latest"))


class BoardStore:
    """Daily operator and match boards under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, board: str) -> str:
        """Folder of one board's table."""
        return f"{self.root}/{board}_boards"

    def _day_path(self, board: str, day: dt.date) -> str:
        return f"{self.path(board)}/board_date={day.isoformat()}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)

    def read(self, board: str) -> DataFrame:
        """Current stored rows; ``board_date`` comes from the folder names.

        Rows with a null ``match_id`` only mark a day stored as empty and
        are left out.  A board never stored reads as an empty table.
        """
        return self._rows(board).where(F.col("match_id").isNotNull())

    def _rows(self, board: str) -> DataFrame:
        schema = _SCHEMAS[board]
        if not self._exists(self.path(board)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(board))

    def create(self, operator_rows: DataFrame | None = None,
               match_rows: DataFrame | None = None) -> "BoardStore":
        """Start the store from resolved current rows; a board without rows
        is left unwritten until its first day is stored."""
        for board, rows in ((OPERATOR, operator_rows), (MATCH, match_rows)):
            if rows is None:
                continue
            (rows.select(*_SCHEMAS[board].fieldNames()).repartition("board_date")
             .write.mode("overwrite").partitionBy("board_date").parquet(self.path(board)))
        return self

    def seed_from_history(self, operator_history: DataFrame,
                          match_history: DataFrame) -> "BoardStore":
        """Start the store from history tables, keeping each date's latest version."""
        return self.create(current_versions(operator_history), current_versions(match_history))

    def stored_dates(self, board: str) -> DataFrame:
        """Dates with a stored board, empty ones too."""
        return self._rows(board).select("board_date").distinct()

    def replace_days(self, board: str, rows: DataFrame, days: Iterable[dt.date] = ()) -> None:
        """Store the boards in ``rows`` (one or more dates), replacing those dates.

        One job with dynamic partition overwrite replaces exactly the dates
        that receive rows.  Each date in ``days`` also gets a marker row
        with a null ``match_id``, so a chosen date with no board rows is
        replaced by an empty board instead of keeping its old one.
        """
        schema = _SCHEMAS[board]
        out = rows.select(*[c for c in schema.fieldNames() if c != "stored_at"])
        days = sorted(set(days))
        if days:
            markers = self.spark.createDataFrame([(d,) for d in days], "board_date date")
            out = out.unionByName(markers, allowMissingColumns=True)
        stamped = out.withColumn("stored_at", F.current_timestamp()).select(*schema.fieldNames())
        (stamped.repartition("board_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("board_date")
         .parquet(self.path(board)))


def latest_dates(boards: DataFrame, as_of: dt.date, n: int = C.ROLLING_DAYS) -> list[dt.date]:
    """The ``n`` latest stored board dates up to ``as_of`` (all if fewer).

    At most ``n`` dates come back to the driver; readers then filter on
    them as literals, which prunes the store to those partitions.
    """
    rows = (boards.where(F.col("board_date") <= F.lit(as_of)).select("board_date").distinct()
            .orderBy(F.desc("board_date")).limit(n).collect())
    return sorted(r.board_date for r in rows)


def calendar_window(as_of: dt.date, n: int = C.ROLLING_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the ``n`` calendar days ending at ``as_of``."""
    return as_of - dt.timedelta(days=n - 1), as_of
