"""A hand-computed log: both boards and the exact text of both reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators import leaderboards as L
from killboard.operators import profiling as P
from killboard.operators.validation import validate_log
from killboard.sources import reports

A = "aaa00000-0000-4000-8000-000000000000"
B = "bbb00000-0000-4000-8000-000000000000"
CC = "ccc00000-0000-4000-8000-000000000000"


def player(n):
    return f"00000000-0000-4000-8000-00000000000{n}"


GOLDEN = [
    (player(1), A, 14, 4), (player(1), A, 24, 3), (player(2), A, 14, 1), (player(2), A, 14, 0),
    (player(1), B, 14, 2), (player(2), B, 24, 4), (player(2), B, 24, 2),
    (player(3), CC, 253, 0), (player(3), CC, 14, 2), (player(3), CC, 14, 2), (player(3), CC, 24, 2),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [r + (dt.date(2024, 10, 27), dt.datetime(2024, 10, 27, 12)) for r in GOLDEN]
    return spark.createDataFrame(rows, C.MATCH_LOG_SCHEMA)


def test_operator_report_text(spark, golden, tmp_path):
    board = L.operator_board(validate_log(golden))
    board = board.withColumn("board_date", F.lit(dt.date(2024, 10, 27)))
    path = str(tmp_path / "op")
    reports.write_report(reports.operator_report_lines(board), path)
    assert reports.read_report(spark, path) == [
        f"14|{B}:2.0,{CC}:2.0,{A}:1.6666666666666667",
        f"24|{A}:3.0,{B}:3.0,{CC}:2.0",
        f"253|{CC}:0.0",
    ]


def test_match_report_text(spark, golden, tmp_path):
    board = L.match_board(validate_log(golden))
    path = str(tmp_path / "m")
    reports.write_report(reports.match_report_lines(board), path)
    # The best player's total, not the match total: A scores 7, not 8.
    assert reports.read_report(spark, path) == [f"{A}:7", f"{B}:6", f"{CC}:6"]


def test_profile_of_golden_log(golden):
    valid = validate_log(golden)
    hist = {r.nb_kills: r.n_rows for r in P.profile_kill_histogram(valid).collect()}
    assert hist == {0: 2, 1: 1, 2: 5, 3: 1, 4: 2}
    stats = P.profile_match_size_stats(valid).first()
    assert stats.n_matches == 3
    assert stats.mean_rows == pytest.approx(3.666667, abs=1e-6)
    assert stats.std_rows == pytest.approx(0.577350, abs=1e-6)
    counts = P.profile_distinct_counts(valid).first()
    assert (counts.n_matches, counts.n_players) == (3, 3)


def test_small_means_never_print_an_exponent(spark):
    from killboard.functions.text import double_text
    df = spark.createDataFrame([(0.0005,), (2.0,), (1 / 3,), (1e-7,)], "x double")
    assert [r[0] for r in df.select(double_text("x")).collect()] == [
        "0.0005", "2.0", "0.3333333333333333", "0.0000001"]


def test_large_and_tiny_values_keep_their_digits(spark):
    from killboard.functions.text import double_text
    values = [12345678.0, 1e25, -2.5e-5, 1 / 3e11, 123456789012.5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(double_text("x")).collect()]
    assert texts == ["12345678.0", "10000000000000000000000000.0", "-0.000025",
                     "0.000000000003333333333333333", "123456789012.5"]
    assert [float(t) for t in texts] == values
