"""Board properties that must hold for any log, checked on logs built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from killboard.operators import leaderboards as L
from killboard.operators import synthetic as G
from killboard.sources import csv_files


@pytest.fixture(scope="module")
def log(spark):
    return G.generate_match_log(spark, 300, seed=31).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


def test_boards_do_not_depend_on_order_or_partitions(spark, log):
    shuffled = log.repartition(13, "player_id").sortWithinPartitions(F.rand(5))
    assert rows(L.operator_board(log)) == rows(L.operator_board(shuffled))
    assert rows(L.match_board(log)) == rows(L.match_board(log.coalesce(1)))


def test_merging_boards_of_match_disjoint_parts_equals_the_whole(spark, log):
    part = F.substring("match_id", 1, 1) < "8"
    a, b = log.where(part), log.where(~part)
    whole_ops = L.operator_board(log)
    parts_ops = (L.operator_board(a).withColumn("board_date", F.lit(dt.date(2024, 1, 1)))
                 .unionByName(L.operator_board(b).withColumn("board_date",
                                                              F.lit(dt.date(2024, 1, 2)))))
    merged = L.merge_operator_boards(parts_ops.drop("rank"))
    assert rows(merged.drop("board_date")) == rows(whole_ops)
    parts_matches = (L.match_board(a).withColumn("board_date", F.lit(dt.date(2024, 1, 1)))
                     .unionByName(L.match_board(b).withColumn("board_date",
                                                                F.lit(dt.date(2024, 1, 2)))))
    merged_matches = L.merge_match_boards(parts_matches.drop("rank"))
    assert rows(merged_matches.drop("board_date")) == rows(L.match_board(log))


def test_csv_replace_keeps_and_append_doubles(spark, tmp_path):
    # Made-up rows for the test, including a null and an empty id.
    data = [("a", "m1", 14, 1, dt.date(2024, 10, 1)), (None, "m1", 24, 2, dt.date(2024, 10, 1)),
            ("", "m,2", None, 3, dt.date(2024, 10, 2)), (" pad\t", 'q"uote', 253, 4,
                                                        dt.date(2024, 10, 2))]
    df = spark.createDataFrame(
        data, "player_id string, match_id string, operator_id smallint, nb_kills smallint, "
              "log_date date")
    path = str(tmp_path / "csv")
    csv_files.write_log_csv(df, path)
    csv_files.write_log_csv(df, path, mode="overwrite")
    expected = rows(df.select("log_date", "player_id", "match_id", "operator_id", "nb_kills"))
    assert rows(csv_files.read_log_csv(spark, path)) == expected
    csv_files.write_log_csv(df, path, mode="append")
    assert rows(csv_files.read_log_csv(spark, path)) == rows(df.select(
        "log_date", "player_id", "match_id", "operator_id", "nb_kills").unionAll(
        df.select("log_date", "player_id", "match_id", "operator_id", "nb_kills")))
