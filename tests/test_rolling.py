"""Rolling merges of stored boards and the store's replace semantics."""

import datetime as dt

import pytest

from killboard import config as C
from killboard.plans import boards as B
from killboard.sources import board_store as S

D = dt.date


def mid(n):
    return f"{n:08x}-0000-4000-8000-000000000000"


def match_rows(spark, rows):
    """rows: (board_date, match number, kills); stored at noon of the next day."""
    data = [(d, mid(m), k, dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=1))
            for d, m, k in rows]
    return spark.createDataFrame(data, C.MATCH_BOARD_SCHEMA)


def op_rows(spark, rows):
    data = [(d, op, mid(m), float(k), dt.datetime.combine(d, dt.time(12)) + dt.timedelta(days=1))
            for d, op, m, k in rows]
    return spark.createDataFrame(data, C.OPERATOR_BOARD_SCHEMA)


def scores(df):
    return [r.nb_kills for r in df.orderBy("rank").collect()]


def test_three_days_all_merge(spark):
    cur = match_rows(spark, [(D(2024, 10, 1), 1, 5), (D(2024, 10, 2), 2, 6), (D(2024, 10, 3), 3, 7)])
    assert scores(B.rolling_match_board(cur, D(2024, 10, 27))) == [7, 6, 5]


def test_eighth_latest_day_is_left_out(spark):
    rows = [(D(2024, 10, 1), 99, 30)] + [(D(2024, 10, 1 + i), i, i) for i in range(1, 8)]
    got = B.rolling_match_board(match_rows(spark, rows), D(2024, 10, 27))
    assert 30 not in scores(got)
    assert len(scores(got)) == 7


def test_seven_stored_days_over_nine_calendar_days(spark):
    days = [D(2024, 10, d) for d in (1, 2, 4, 5, 7, 8, 9)]
    cur = match_rows(spark, [(d, i, i) for i, d in enumerate(days)])
    assert sorted(scores(B.rolling_match_board(cur, D(2024, 10, 9)))) == list(range(7))
    # The calendar window 10-03 to 10-09 holds only five of them.
    calendar = B.calendar_rolling(cur, D(2024, 10, 9), B.L.merge_match_boards)
    assert sorted(scores(calendar)) == [2, 3, 4, 5, 6]


def test_match_on_two_days_is_two_entries_never_summed(spark):
    cur = match_rows(spark, [(D(2024, 10, 1), 1, 7), (D(2024, 10, 2), 1, 5)])
    assert scores(B.rolling_match_board(cur, D(2024, 10, 2))) == [7, 5]


def test_boards_after_as_of_are_ignored(spark):
    cur = match_rows(spark, [(D(2024, 10, 1), 1, 3), (D(2024, 11, 3), 2, 40)])
    assert scores(B.rolling_match_board(cur, D(2024, 10, 27))) == [3]


def test_no_boards_gives_an_empty_typed_result(spark):
    cur = match_rows(spark, [])
    out = B.rolling_match_board(cur, D(2024, 10, 27))
    assert out.count() == 0
    assert out.columns == ["rank", "match_id", "nb_kills", "board_date"]


def test_operator_merge_keeps_100_per_operator(spark):
    rows = [(D(2024, 10, 1 + d), op, d * 1000 + m, (m % 17) / 4)
            for d in range(3) for op in (14, 24) for m in range(80)]
    out = B.rolling_operator_board(op_rows(spark, rows), D(2024, 10, 27))
    per_op = {r.operator_id: r["count"] for r in out.groupBy("operator_id").count().collect()}
    assert per_op == {14: 100, 24: 100}
    for op in (14, 24):
        got = [r.nb_kills for r in out.where(out.operator_id == op).orderBy("rank").collect()]
        brute = sorted((k for _, o, _, k in rows if o == op), reverse=True)[:100]
        assert got == [float(k) for k in brute]


def test_latest_version_of_a_date_wins(spark):
    d = D(2024, 10, 9)
    rows = [(d, mid(1), 5, dt.datetime(2024, 10, 10, 0, 40)),
            (d, mid(2), 9, dt.datetime(2024, 10, 10, 0, 40)),
            (d, mid(3), 4, dt.datetime(2024, 10, 10, 9, 12))]
    hist = spark.createDataFrame(rows, C.MATCH_BOARD_SCHEMA)
    assert [r.match_id for r in S.current_versions(hist).collect()] == [mid(3)]


@pytest.fixture()
def store(spark, tmp_path):
    return S.BoardStore(spark, str(tmp_path / "store")).create()


def _board(spark, d, pairs):
    return spark.createDataFrame([(d, mid(m), k) for m, k in pairs],
                                 "board_date date, match_id string, nb_kills bigint")


def test_rerun_replaces_only_its_day(spark, store):
    d1, d2 = D(2024, 10, 1), D(2024, 10, 2)
    store.replace_days(S.MATCH, _board(spark, d1, [(1, 5)]).unionByName(_board(spark, d2, [(2, 6)])))
    store.replace_days(S.MATCH, _board(spark, d2, [(3, 9)]), [d2])
    got = sorted((r.board_date, r.match_id) for r in store.read(S.MATCH).collect())
    assert got == [(d1, mid(1)), (d2, mid(3))]


def test_rerun_without_rows_empties_the_day(spark, store):
    d1, d2 = D(2024, 10, 1), D(2024, 10, 2)
    store.replace_days(S.MATCH, _board(spark, d1, [(1, 5)]).unionByName(_board(spark, d2, [(2, 6)])))
    store.replace_days(S.MATCH, _board(spark, d2, []), [d2])
    assert [r.board_date for r in store.read(S.MATCH).collect()] == [d1]
    # A second identical rerun changes nothing.
    store.replace_days(S.MATCH, _board(spark, d2, []), [d2])
    assert [r.board_date for r in store.read(S.MATCH).collect()] == [d1]


def test_board_version_diff_reports_added_dropped_and_rescored(spark):
    d, other = D(2024, 10, 9), D(2024, 10, 10)
    first, second = dt.datetime(2024, 10, 10, 0, 40), dt.datetime(2024, 10, 10, 9, 12)
    rows = [(d, 14, mid(1), 2.0, first), (d, 14, mid(2), 1.0, first), (d, 14, mid(3), 3.0, first),
            (d, 14, mid(1), 2.0, second), (d, 14, mid(2), 1.5, second), (d, 24, mid(4), 0.5, second),
            (other, 14, mid(5), 4.0, first)]
    history = spark.createDataFrame(rows, C.OPERATOR_BOARD_SCHEMA)
    got = sorted((r.operator_id, r.match_id, r.change, r.old_kills, r.new_kills)
                 for r in B.board_version_diff(history).collect())
    assert got == [(14, mid(2), "rescored", 1.0, 1.5), (14, mid(3), "dropped", 3.0, None),
                   (24, mid(4), "added", None, 0.5)]


def test_board_entries_gather_in_rank_order(spark):
    board = spark.createDataFrame(
        [(14, 2, "b", 1.5), (24, 1, "a", 2.0), (14, 1, "c", 3.0), (14, 10, "d", 0.5)],
        "operator_id smallint, rank int, match_id string, nb_kills double")
    got = {r.operator_id: [tuple(m) for m in r.matches]
           for r in B.collect_operator_matches(board).collect()}
    assert got == {14: [(1, "c", 3.0), (2, "b", 1.5), (10, "d", 0.5)], 24: [(1, "a", 2.0)]}
