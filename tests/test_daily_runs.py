"""The daily run, catch-up after a stop and reruns, on small logs built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators import synthetic as G
from killboard.plans import boards as B
from killboard.sources import board_store as S
from killboard.sources import reports

DAYS = [dt.date(2024, 10, 24), dt.date(2024, 10, 25), dt.date(2024, 10, 27)]


@pytest.fixture(scope="module")
def log(spark):
    parts = []
    for i, day in enumerate(DAYS):
        part = G.generate_match_log(spark, 25, seed=20 + i, day=day)
        parts.append(part)
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return whole.withColumn("received_at", F.to_timestamp("log_date")).cache()


def entries(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerunning_a_day_changes_nothing(spark, log, tmp_path):
    store = S.BoardStore(spark, str(tmp_path / "store"))
    first = entries(B.process_daily_log(spark, log, C.Rules(), store, DAYS[-1],
                                        str(tmp_path / "r1")))
    stored = entries(B.store_entries(store))
    second = entries(B.process_daily_log(spark, log, C.Rules(), store, DAYS[-1],
                                         str(tmp_path / "r2")))
    assert first == second
    assert entries(B.store_entries(store)) == stored
    assert (reports.read_report(spark, str(tmp_path / "r1/operator_report_20241027"))
            == reports.read_report(spark, str(tmp_path / "r2/operator_report_20241027")))


def test_daily_runs_then_rolling_merge_all_three_days(spark, log, tmp_path):
    store = S.BoardStore(spark, str(tmp_path / "store"))
    for day in DAYS:
        out = B.process_daily_log(spark, log, C.Rules(), store, day, str(tmp_path / str(day)))
    dates = {r.board_date for r in out.where(F.col("board") == "match").collect()}
    assert dates <= set(DAYS)
    whole = B.L.merge_match_boards(B.daily_match_boards(B.validate_log(log, C.Rules())))
    assert [r.nb_kills for r in out.where(F.col("board") == "match").orderBy("rank").collect()] \
        == [float(r.nb_kills) for r in whole.orderBy("rank").collect()]


def test_resume_after_a_stop_equals_one_run(spark, log, tmp_path):
    once = S.BoardStore(spark, str(tmp_path / "once"))
    full = entries(B.resume_daily_processing(log, C.Rules(), once))
    stopped = S.BoardStore(spark, str(tmp_path / "stopped"))
    B.resume_daily_processing(log.where(F.col("log_date") == DAYS[0]), C.Rules(), stopped)
    resumed = entries(B.resume_daily_processing(log, C.Rules(), stopped))
    assert resumed == full
    assert entries(B.resume_daily_processing(log, C.Rules(), stopped)) == full


def test_rerun_of_chosen_days_keeps_the_others(spark, log, tmp_path):
    store = S.BoardStore(spark, str(tmp_path / "store"))
    B.rerun_days(log, C.Rules(), store)
    before = {r.board_date: r["count"] for r in store.read(S.MATCH).groupBy("board_date").count().collect()}
    empty_day = dt.date(2024, 10, 26)
    B.rerun_days(log, C.Rules(), store, [DAYS[0], empty_day])
    after = {r.board_date: r["count"] for r in store.read(S.MATCH).groupBy("board_date").count().collect()}
    assert after == before
    assert empty_day not in after


def test_catch_up_after_a_stop_between_the_two_boards(spark, log, tmp_path, monkeypatch):
    once = S.BoardStore(spark, str(tmp_path / "once"))
    full = entries(B.resume_daily_processing(log, C.Rules(), once))
    store = S.BoardStore(spark, str(tmp_path / "store"))
    write, written = store.replace_days, []

    def stop_after_one(*args):
        if written:
            raise KeyboardInterrupt
        written.append(args)
        write(*args)

    monkeypatch.setattr(store, "replace_days", stop_after_one)
    with pytest.raises(KeyboardInterrupt):
        B.resume_daily_processing(log, C.Rules(), store)
    monkeypatch.undo()
    assert entries(B.resume_daily_processing(log, C.Rules(), store)) == full


def test_a_day_stored_as_empty_counts_among_the_latest_seven(spark, tmp_path):
    store = S.BoardStore(spark, str(tmp_path / "store"))
    day = lambda d: dt.date(2024, 10, d)
    rows = spark.createDataFrame([(day(d), f"m{d}", d) for d in range(1, 8)],
                                 "board_date date, match_id string, nb_kills long")
    store.replace_days(S.MATCH, rows, [day(8)])
    board = B.rolling_match_board(store.read(S.MATCH), day(8), stored=store.stored_dates(S.MATCH))
    assert [r.match_id for r in board.orderBy("rank").collect()] == [
        "m7", "m6", "m5", "m4", "m3", "m2"]


def test_stored_entries_of_a_date_with_invalid_rows_only_are_absent(spark, log):
    bad = log.where(F.col("log_date") == DAYS[0]).withColumn("nb_kills", F.lit(99).cast("smallint"))
    stored = spark.createDataFrame([(DAYS[0], 14, "m", 1.0), (DAYS[1], 14, "m", 1.0)],
                                   "board_date date, operator_id short, match_id string, "
                                   "nb_kills double")
    (row,) = B.board_reconciliation(bad, C.Rules(), stored).collect()
    assert (row.log_date, row.status, row.recomputed_kills) == (DAYS[0], "absent", None)
