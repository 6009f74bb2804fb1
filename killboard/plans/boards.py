"""Daily boards, their store, the rolling merges and the daily run.

The daily run validates a day's log, stores its operator and match boards
(replacing that date), merges the seven latest stored dates into rolling
boards and writes both text reports.  Stored boards are small (at most
2,400 and 10 rows a day), so everything after the log's aggregation runs
on little data; the log itself is read once per board, with the day's
predicate pushed to the scan.

Jobs that write take their output folder as an argument; the ``*_job``
functions of (session, table folder) write under a fresh folder in the
session's shared checkpoint location and return what they read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from killboard import config as C
from killboard.functions.lines import log_date_from_file_name
from killboard.operators import leaderboards as L
from killboard.operators.validation import validate_log
from killboard.plans import ingest
from killboard.session import scratch_dir
from killboard.sources import board_store as S
from killboard.sources import csv_files, reports
from killboard.sources import tables as T

def daily_operator_boards(valid: DataFrame, k: int = C.OPERATOR_BOARD_SIZE) -> DataFrame:
    """Operator board of every log date present, keyed by ``board_date``."""
    return (L.operator_board(valid, k, by=["log_date"])
            .withColumnRenamed("log_date", "board_date"))


def daily_match_boards(valid: DataFrame, k: int = C.MATCH_BOARD_SIZE) -> DataFrame:
    """Match board of every log date present, keyed by ``board_date``."""
    return L.match_board(valid, k, by=["log_date"]).withColumnRenamed("log_date", "board_date")


def ranked_operator_rows(rows: DataFrame) -> DataFrame:
    """Stored operator rows numbered per (date, operator), best first."""
    w = Window.partitionBy("board_date", "operator_id").orderBy(F.desc("nb_kills"), "match_id")
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def ranked_match_rows(rows: DataFrame) -> DataFrame:
    """Stored match rows numbered per date, best first."""
    w = Window.partitionBy("board_date").orderBy(F.desc("nb_kills"), "match_id")
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def store_entries(store: S.BoardStore) -> DataFrame:
    """Every current stored entry of both boards, ranked, one schema."""
    ops = ranked_operator_rows(store.read(S.OPERATOR)).select(
        F.lit("operator").alias("board"), "board_date", "operator_id", "rank", "match_id",
        F.col("nb_kills").cast("double"))
    matches = ranked_match_rows(store.read(S.MATCH)).select(
        F.lit("match").alias("board"), "board_date", F.lit(None).cast("smallint").alias("operator_id"),
        "rank", "match_id", F.col("nb_kills").cast("double"))
    return ops.unionByName(matches)


def store_daily_boards(store: S.BoardStore, valid: DataFrame,
                       days: Iterable[dt.date] = ()) -> None:
    """Compute and store both boards of every date in ``valid``.

    Each board scans the log for the columns that it needs; nothing is kept
    on executors in between. The operator board is written last: a date that
    has one has both, whenever a run stops. Dates listed in ``days`` are
    replaced even when they have no valid row.
    """
    days = list(days)
    store.replace_days(S.MATCH, daily_match_boards(valid), days)
    store.replace_days(S.OPERATOR, daily_operator_boards(valid), days)


def rolling_operator_board(current: DataFrame, as_of: dt.date, n_days: int = C.ROLLING_DAYS,
                           stored: DataFrame | None = None) -> DataFrame:
    """Merge the ``n_days`` latest stored operator boards up to ``as_of``.

    ``stored`` lists the stored dates where some have empty boards, which
    ``current`` can't show.
    """
    dates = S.latest_dates(current if stored is None else stored, as_of, n_days)
    return L.merge_operator_boards(current.where(F.col("board_date").isin(dates)))


def rolling_match_board(current: DataFrame, as_of: dt.date, n_days: int = C.ROLLING_DAYS,
                        stored: DataFrame | None = None) -> DataFrame:
    """Merge match boards as ``rolling_operator_board`` does operator boards."""
    dates = S.latest_dates(current if stored is None else stored, as_of, n_days)
    return L.merge_match_boards(current.where(F.col("board_date").isin(dates)))


def calendar_rolling(history: DataFrame, as_of: dt.date,
                     merge: Callable[[DataFrame], DataFrame],
                     n_days: int = C.ROLLING_DAYS) -> DataFrame:
    """Merge the current boards dated within the ``n_days`` calendar days to ``as_of``."""
    first, last = S.calendar_window(as_of, n_days)
    window = history.where(F.col("board_date").between(F.lit(first), F.lit(last)))
    return merge(S.current_versions(window))


def history_current(history: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Current versions of a history table, optionally only dates up to ``as_of``."""
    if as_of is not None:
        history = history.where(F.col("board_date") <= F.lit(as_of))
    return S.current_versions(history)


def recent_dates(dates: DataFrame, n_days: int = C.ROLLING_DAYS) -> DataFrame:
    """Each of the distinct ``dates`` as as_of, with the up to ``n_days`` latest ones until it."""
    numbered = dates.withColumn("i", F.row_number().over(Window.orderBy("board_date")))
    return (numbered.select(F.col("board_date").alias("as_of"), "i")
            .withColumn("j", F.explode(F.sequence(F.col("i") - (n_days - 1), F.col("i"))))
            .join(numbered.select(F.col("i").alias("j"), "board_date"), "j")
            .select("as_of", "board_date"))


def rolling_history_replay(current: DataFrame, n_days: int = C.ROLLING_DAYS,
                           k: int = C.OPERATOR_BOARD_SIZE) -> DataFrame:
    """The rolling operator board as it stood after each stored date.

    Stored dates are numbered in order; each date D is paired with itself
    and the ``n_days - 1`` stored dates before it.  The pairing has at most
    ``n_days`` rows per stored date, and each D's merge is a top-k per
    (D, operator) over the entries of its dates.
    """
    pairs = recent_dates(current.select("board_date").distinct(), n_days)
    return L.merge_operator_boards(current.join(pairs, "board_date"), k, by=["as_of"])


def board_reconciliation(log: DataFrame, rules: C.Rules, current: DataFrame) -> DataFrame:
    """Stored operator entries checked against the log for dates having both.

    A date whose log rows are all invalid counts as well; its entries are absent.

    Only log rows whose (date, match, operator) is a stored entry are
    aggregated: a semi join against the stored entries (a few thousand a
    day) comes first, so the recomputation never groups the whole log.
    """
    valid = validate_log(log, rules)
    log_dates = log.select(F.col("log_date").alias("board_date")).distinct()
    stored = current.join(log_dates, "board_date", "left_semi")
    keys = stored.select(F.col("board_date").alias("log_date"), "match_id", "operator_id")
    relevant = valid.join(keys, ["log_date", "match_id", "operator_id"], "left_semi")
    means = relevant.groupBy("log_date", "match_id", "operator_id").agg(
        F.avg("nb_kills").alias("recomputed_kills"))
    joined = (stored.withColumnRenamed("board_date", "log_date")
              .join(means, ["log_date", "match_id", "operator_id"], "left"))
    status = (F.when(F.col("recomputed_kills").isNull(), "absent")
              .when(F.abs(F.col("recomputed_kills") - F.col("nb_kills")) <= 1e-9, "same")
              .otherwise("differs"))
    return joined.select("log_date", "operator_id", "match_id", status.alias("status"),
                         F.col("nb_kills").alias("stored_kills"), "recomputed_kills")


def process_daily_log(spark: SparkSession, log: DataFrame, rules: C.Rules, store: S.BoardStore,
                      day: dt.date, report_dir: str) -> DataFrame:
    """The daily run for ``day``: store both boards, roll seven stored days, report.

    Returns one row per rolling entry, ``board`` telling the two apart.
    Rerunning the same day replaces that day's boards and gives the same
    result.
    """
    day_log = validate_log(log.where(F.col("log_date") == F.lit(day)), rules)
    store_daily_boards(store, day_log, [day])
    op_board = rolling_operator_board(store.read(S.OPERATOR), day,
                                      stored=store.stored_dates(S.OPERATOR))
    match_board = rolling_match_board(store.read(S.MATCH), day,
                                      stored=store.stored_dates(S.MATCH))
    reports.write_report(reports.operator_report_lines(op_board),
                         f"{report_dir}/operator_report_{day:%Y%m%d}")
    reports.write_report(reports.match_report_lines(match_board),
                         f"{report_dir}/match_report_{day:%Y%m%d}")
    return (op_board.select(F.lit("operator").alias("board"), "operator_id", "rank", "match_id",
                            F.col("nb_kills").cast("double"), "board_date")
            .unionByName(match_board.select(
                F.lit("match").alias("board"), F.lit(None).cast("smallint").alias("operator_id"),
                "rank", "match_id", F.col("nb_kills").cast("double"), "board_date")))


def process_raw_log_files(spark: SparkSession, lines: DataFrame, rules: C.Rules,
                          store: S.BoardStore, report_dir: str) -> DataFrame:
    """The daily run for every date that the raw files' names hold.

    ``lines`` has file_name and line. The lines are parsed once into a log
    table, and one job per board replaces the boards of all these dates; a
    date without valid rows gets empty ones. As a rolling board looks back
    only, the boards of all dates can be stored before any are merged. Each
    date gets operator_top100_YYYYMMDD.txt and match_top10_YYYYMMDD.txt in
    ``report_dir``, where reports of other dates stay. Files whose names hold
    no date are left out.

    Returns the rolling boards as they stood after each date: as_of, board
    (operator or match), operator_id, rank, match_id, nb_kills, board_date.
    """
    days = [r.day for r in lines.select(log_date_from_file_name(F.col("file_name")).alias("day"))
            .where("day is not null").distinct().collect()]
    table = scratch_dir(spark, "raw-log")
    ingest.write_log_table(ingest.parsed_valid_log(lines, rules).where("log_date is not null"), table)
    store_daily_boards(store, ingest.read_log_table(spark, table), days)
    out = []
    for board, merge, report, name in (
            (S.OPERATOR, L.merge_operator_boards, reports.operator_report_lines, "operator_top100"),
            (S.MATCH, L.merge_match_boards, reports.match_report_lines, "match_top10")):
        pairs = recent_dates(store.stored_dates(board)).where(F.col("as_of").isin(days))
        rolling = merge(store.read(board).join(pairs, "board_date"), by=["as_of"])
        reports.write_dated_reports(report(rolling, ["as_of"]), days, report_dir, name)
        out.append(rolling.withColumn("board", F.lit(board))
                   .withColumn("nb_kills", F.col("nb_kills").cast("double")))
    return out[0].unionByName(out[1], allowMissingColumns=True).select(
        "as_of", "board", "operator_id", "rank", "match_id", "nb_kills", "board_date")


def resume_daily_processing(log: DataFrame, rules: C.Rules, store: S.BoardStore) -> DataFrame:
    """Store boards for every log date that has no stored operator board yet.

    Dates already stored are not recomputed.  The missing dates (a short
    list, one per day) filter the log as literals, so only their files are
    read; all of them are computed and stored in one job per board.
    """
    log_dates = log.select("log_date").distinct()
    stored = store.stored_dates(S.OPERATOR).withColumnRenamed("board_date", "log_date")
    missing = sorted(r.log_date for r in log_dates.join(stored, "log_date", "left_anti").collect())
    if missing:
        valid = validate_log(log.where(F.col("log_date").isin(missing)), rules)
        store_daily_boards(store, valid, missing)
    return store_entries(store)


def rerun_days(log: DataFrame, rules: C.Rules, store: S.BoardStore,
               days: Iterable[dt.date] | None = None) -> DataFrame:
    """Recompute and replace the boards of ``days`` (default: every log date).

    A chosen date without valid rows ends with empty boards; other dates
    keep their stored version.  Running twice gives the same store.
    """
    if days is None:
        days = [r.log_date for r in log.select("log_date").distinct().collect()]
    days = sorted(set(days))
    valid = validate_log(log.where(F.col("log_date").isin(days)), rules)
    store_daily_boards(store, valid, days)
    return store_entries(store)


# Jobs of (session, table folder).

def _seeded_store(spark: SparkSession, root: str, purpose: str) -> S.BoardStore:
    store = S.BoardStore(spark, scratch_dir(spark, purpose))
    return store.seed_from_history(T.read_operator_board_history(spark, root),
                                   T.read_match_board_history(spark, root))


def daily_operator_top_100_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the operator board of every log date; return the stored boards."""
    log, rules = T.read_match_log(spark, root), T.load_rules(spark, root)
    store = S.BoardStore(spark, scratch_dir(spark, "daily-operator")).create()
    store.replace_days(S.OPERATOR, daily_operator_boards(validate_log(log, rules)))
    return (ranked_operator_rows(store.read(S.OPERATOR))
            .select(F.col("board_date").alias("log_date"), "operator_id", "rank", "match_id",
                    "nb_kills"))


def daily_match_top_10_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the match board of every log date; return the stored boards."""
    log, rules = T.read_match_log(spark, root), T.load_rules(spark, root)
    store = S.BoardStore(spark, scratch_dir(spark, "daily-match")).create()
    store.replace_days(S.MATCH, daily_match_boards(validate_log(log, rules)))
    return (ranked_match_rows(store.read(S.MATCH))
            .select(F.col("board_date").alias("log_date"), "rank", "match_id", "nb_kills"))


def rolling_operator_top_100_job(spark: SparkSession, root: str,
                                 as_of: dt.date = C.DEFAULT_DAY) -> DataFrame:
    """Rolling operator board over the 7 latest stored dates, and its report."""
    current = history_current(T.read_operator_board_history(spark, root), as_of)
    board = rolling_operator_board(current, as_of)
    reports.write_report(reports.operator_report_lines(board),
                         scratch_dir(spark, "operator-report"))
    return board


def rolling_match_top_10_job(spark: SparkSession, root: str,
                             as_of: dt.date = C.DEFAULT_DAY) -> DataFrame:
    """Rolling match board over the 7 latest stored dates, and its report."""
    current = history_current(T.read_match_board_history(spark, root), as_of)
    board = rolling_match_board(current, as_of)
    reports.write_report(reports.match_report_lines(board), scratch_dir(spark, "match-report"))
    return board


def rolling_operator_top_100_calendar_job(spark: SparkSession, root: str,
                                          as_of: dt.date = dt.date(2024, 10, 20)) -> DataFrame:
    """Operator board over the 7 calendar days up to ``as_of``."""
    return calendar_rolling(T.read_operator_board_history(spark, root), as_of,
                            L.merge_operator_boards)


def rolling_match_top_10_calendar_job(spark: SparkSession, root: str,
                                      as_of: dt.date = dt.date(2024, 10, 20)) -> DataFrame:
    """Match board over the 7 calendar days up to ``as_of``."""
    return calendar_rolling(T.read_match_board_history(spark, root), as_of, L.merge_match_boards)


def rolling_history_replay_job(spark: SparkSession, root: str) -> DataFrame:
    """Rolling operator board as it stood after each stored date."""
    return rolling_history_replay(history_current(T.read_operator_board_history(spark, root)))


def current_operator_boards_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored version of every date's operator board."""
    return S.current_versions(T.read_operator_board_history(spark, root))


def current_match_boards_job(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored version of every date's match board."""
    return S.current_versions(T.read_match_board_history(spark, root))


def board_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored operator boards checked against the log where both exist."""
    log, rules = T.read_match_log(spark, root), T.load_rules(spark, root)
    current = S.current_versions(T.read_operator_board_history(spark, root))
    return board_reconciliation(log, rules, current)


def export_daily_boards_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Export current operator boards as YYYYMMDD.csv files and read them back."""
    out = scratch_dir(spark, "board-csv")
    current = S.current_versions(T.read_operator_board_history(spark, root))
    csv_files.write_daily_board_csvs(spark, current, out)
    return csv_files.read_daily_board_csvs(spark, out)


def process_daily_log_job(spark: SparkSession, root: str,
                          day: dt.date = C.DEFAULT_DAY) -> DataFrame:
    """The daily run for ``day`` against a store seeded from the history tables."""
    store = _seeded_store(spark, root, "process")
    log, rules = T.read_match_log(spark, root), T.load_rules(spark, root)
    return process_daily_log(spark, log, rules, store, day, f"{store.root}/reports")


def process_raw_log_files_job(spark: SparkSession, root: str) -> DataFrame:
    """The daily run from all raw log files against a store seeded from the history tables."""
    store = _seeded_store(spark, root, "process-raw")
    return process_raw_log_files(spark, T.read_log_lines(spark, root), T.load_rules(spark, root),
                                 store, f"{store.root}/reports")


def resume_daily_processing_job(spark: SparkSession, root: str) -> DataFrame:
    """Catch up every log date missing from a store seeded from the history tables."""
    store = _seeded_store(spark, root, "resume")
    log, rules = T.read_match_log(spark, root), T.load_rules(spark, root)
    return resume_daily_processing(log, rules, store)


def rerun_days_replace_boards_job(spark: SparkSession, root: str,
                                  days: Iterable[dt.date] | None = None) -> DataFrame:
    """Replace the stored boards of ``days`` (default every log date)."""
    store = _seeded_store(spark, root, "rerun")
    log, rules = T.read_match_log(spark, root), T.load_rules(spark, root)
    return rerun_days(log, rules, store, days)


def last_seven_days_job(spark: SparkSession, root: str,
                        as_of: dt.date = C.DEFAULT_DAY) -> DataFrame:
    """The 7 latest stored operator board dates up to ``as_of`` (all if fewer)."""
    dates = (T.read_operator_board_history(spark, root)
             .where(F.col("board_date") <= F.lit(as_of)).select("board_date").distinct())
    return dates.orderBy(F.desc("board_date")).limit(C.ROLLING_DAYS)


def merge_operator_top_100_job(spark: SparkSession, root: str) -> DataFrame:
    """Every current stored operator board pooled, the 100 best entries per operator."""
    return L.merge_operator_boards(S.current_versions(T.read_operator_board_history(spark, root)))


def merge_match_top_10_job(spark: SparkSession, root: str) -> DataFrame:
    """Every current stored match board pooled, the 10 best entries."""
    return L.merge_match_boards(S.current_versions(T.read_match_board_history(spark, root)))


def collect_operator_matches(board: DataFrame) -> DataFrame:
    """Each operator's board entries gathered into one list in rank order.

    A list holds at most the board size, so the gathering is bounded.
    """
    return board.groupBy("operator_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "match_id", "nb_kills"))).alias("matches"))


def collect_operator_matches_job(spark: SparkSession, root: str,
                                 as_of: dt.date = C.DEFAULT_DAY) -> DataFrame:
    """The rolling operator board as one ordered list of entries per operator."""
    current = history_current(T.read_operator_board_history(spark, root), as_of)
    return collect_operator_matches(rolling_operator_board(current, as_of))


def operator_report_job(spark: SparkSession, root: str,
                        as_of: dt.date = C.DEFAULT_DAY) -> DataFrame:
    """Write the rolling operator report; return its lines with their operator."""
    current = history_current(T.read_operator_board_history(spark, root), as_of)
    lines = reports.operator_report_lines(rolling_operator_board(current, as_of))
    reports.write_report(lines, scratch_dir(spark, "operator-report"))
    return lines.select(F.col("order").cast("smallint").alias("operator_id"),
                        F.col("value").alias("line"))


def match_report_job(spark: SparkSession, root: str,
                     as_of: dt.date = C.DEFAULT_DAY) -> DataFrame:
    """Write the rolling match report; return its lines with their rank."""
    current = history_current(T.read_match_board_history(spark, root), as_of)
    lines = reports.match_report_lines(rolling_match_board(current, as_of))
    reports.write_report(lines, scratch_dir(spark, "match-report"))
    return lines.select(F.col("order").cast("int").alias("rank"), F.col("value").alias("line"))


def write_daily_results(spark: SparkSession, operator_boards: DataFrame,
                        match_boards: DataFrame, path: str) -> tuple[str, str]:
    """Store both boards as headered ``YYYYMMDD.csv`` files, one per date and board.

    Returns the two folders (``operator_top_100`` and ``match_top_10``).
    """
    ops, matches = f"{path}/operator_top_100", f"{path}/match_top_10"
    csv_files.write_daily_board_csvs(spark, operator_boards, ops, "operator")
    csv_files.write_daily_board_csvs(spark, match_boards, matches, "match")
    return ops, matches


def read_daily_results(spark: SparkSession, ops_path: str, matches_path: str) -> DataFrame:
    """Both boards' dated CSV files as one table of entries."""
    ops = csv_files.read_daily_board_csvs(spark, ops_path, "operator")
    matches = csv_files.read_daily_board_csvs(spark, matches_path, "match")
    return (ops.select(F.lit("operator").alias("board"), "board_date", "operator_id", "match_id",
                       "nb_kills")
            .unionByName(matches.select(
                F.lit("match").alias("board"), "board_date",
                F.lit(None).cast("smallint").alias("operator_id"), "match_id",
                F.col("nb_kills").cast("double").alias("nb_kills"))))


def write_daily_results_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the current stored boards as dated CSV files and read them back."""
    ops, matches = write_daily_results(
        spark, S.current_versions(T.read_operator_board_history(spark, root)),
        S.current_versions(T.read_match_board_history(spark, root)),
        scratch_dir(spark, "daily-results"))
    return read_daily_results(spark, ops, matches)


def board_version_diff(history: DataFrame, keys=("board_date", "operator_id", "match_id")
                       ) -> DataFrame:
    """What the latest stored version of each date changed against the previous one.

    Only dates stored more than once appear.  An entry, identified by
    ``keys``, is ``added`` when only the latest version holds it,
    ``dropped`` when only the previous one does, and ``rescored`` when both
    hold it with scores more than 1e-9 apart.  Versions are numbered per
    date over its few stored versions, and both sides of the comparison
    are one date's board.
    """
    keys = list(keys)
    versions = history.select("board_date", "stored_at").distinct().withColumn(
        "v", F.row_number().over(Window.partitionBy("board_date").orderBy(F.desc("stored_at"))))
    latest = versions.where(F.col("v") == 1).drop("v")
    previous = versions.where(F.col("v") == 2).drop("v")
    new = (history.join(latest, ["board_date", "stored_at"], "left_semi")
           .join(previous.select("board_date"), "board_date", "left_semi")
           .select(*keys, F.col("nb_kills").cast("double").alias("new_kills")))
    old = (history.join(previous, ["board_date", "stored_at"], "left_semi")
           .select(*keys, F.col("nb_kills").cast("double").alias("old_kills")))
    joined = new.join(old, keys, "full")
    change = (F.when(F.col("old_kills").isNull(), "added")
              .when(F.col("new_kills").isNull(), "dropped")
              .when(F.abs(F.col("new_kills") - F.col("old_kills")) > 1e-9, "rescored"))
    return (joined.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*keys, "change", "old_kills", "new_kills"))


def board_version_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Changes between the two latest stored versions of each date, for both boards."""
    ops = board_version_diff(T.read_operator_board_history(spark, root))
    matches = board_version_diff(T.read_match_board_history(spark, root),
                                 keys=("board_date", "match_id"))
    return (ops.select(F.lit("operator").alias("board"), *ops.columns)
            .unionByName(matches.select(F.lit("match").alias("board"), "board_date",
                                        F.lit(None).cast("smallint").alias("operator_id"),
                                        "match_id", "change", "old_kills", "new_kills")))
