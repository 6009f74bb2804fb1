"""Quarantine, sharding and raw-file streaming on small inputs built here."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators.validation import validate_log
from killboard.plans import ingest as I
from killboard.sources import csv_files
from killboard.streaming import ingest as IN

P = "00000000-0000-4000-8000-000000000001"


def log_rows(spark):
    # Made-up rows for the test: valid ones, damaged ones and an exact repeat.
    t = dt.datetime(2024, 10, 27, 12)
    d = dt.date(2024, 10, 27)
    rows = [
        (P, "00700000-0000-4000-8000-000000000000", 14, 1, d, t),
        (P, "00700000-0000-4000-8000-000000000000", 14, 1, d, t),
        (P, "1e300000-0000-4000-8000-000000000000", 253, 4, d, t),
        (P, "abc00000-0000-4000-8000-000000000000", 24, 2, d, t),
        (None, "abc00000-0000-4000-8000-000000000000", 24, 2, d, t),
        ("not-a-uuid", "abc00000-0000-4000-8000-000000000000", 24, 2, d, t),
        (P, "abc00000-0000-4000-8000-000000000000", 300, 2, d, t),
        (P, "abc00000-0000-4000-8000-000000000000", 24, -1, d, t),
    ]
    return spark.createDataFrame(rows, C.MATCH_LOG_SCHEMA)


def test_clean_and_quarantine_hold_every_row_once(spark, tmp_path):
    log = log_rows(spark)
    I.write_quarantine(log, C.Rules(), str(tmp_path / "q"))
    clean_rows = spark.read.schema(C.MATCH_LOG_SCHEMA).parquet(str(tmp_path / "q/part=clean"))
    quarantined = I.read_quarantine(spark, str(tmp_path / "q"))
    assert Counter(tuple(r) for r in clean_rows.select(*log.columns).collect()) == \
        Counter(tuple(r) for r in validate_log(log).collect())
    assert sorted(r.reason for r in quarantined.collect()) == [
        "bad_player_id", "kills_out_of_range", "null_field", "unknown_operator"]
    assert clean_rows.count() + quarantined.count() == log.count()


def test_a_clean_log_has_an_empty_quarantine(spark, tmp_path):
    I.write_quarantine(validate_log(log_rows(spark)), C.Rules(), str(tmp_path / "q"))
    assert I.read_quarantine(spark, str(tmp_path / "q")).count() == 0


def test_csv_keeps_line_breaks_and_control_characters_in_ids(spark, tmp_path):
    ids = ["a\rb", "a\r\nb", "a\nb", "\u0000", "", None, "x", 'q"', " pad\t", "a,b"]  # made up
    day = dt.date(2024, 10, 27)
    log = spark.createDataFrame([(i, i, 14, 1, day) for i in ids],
                                "player_id string, match_id string, operator_id short, "
                                "nb_kills short, log_date date")
    csv_files.write_log_csv(log, str(tmp_path / "csv"))
    back = csv_files.read_log_csv(spark, str(tmp_path / "csv")).select(log.columns)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, log.collect()))


def test_shards_keep_numeric_looking_prefixes_as_text(spark, tmp_path):
    valid = validate_log(log_rows(spark))
    path = str(tmp_path / "shards")
    I.shard_by_match_prefix(valid, path, n=3)
    back = I.read_shards(spark, path)
    assert sorted({r.match_prefix for r in back.collect()}) == ["007", "1e3", "abc"]
    assert back.count() == valid.count()
    assert back.where(F.col("match_prefix") != F.substring("match_id", 1, 3)).count() == 0


def test_raw_file_stream_survives_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    m = "aaa00000-0000-4000-8000-000000000000"
    # Made-up log files for the test, with a header, a CRLF line and a damaged line.
    (landing / "c1__matches_20241026.log").write_bytes(
        f"player_id,match_id,operator_id,nb_kills\n{P},{m},14,1\r\n{P},{m},14,9\n".encode())
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    IN.start_raw_lines_ingest(IN.read_raw_lines_stream(spark, str(landing), 1), C.Rules(),
                              table, ckpt).awaitTermination()
    (landing / "c1__matches_20241027.log").write_bytes(f'"{P}","{m}","253","4"\n{P},{m},24,+2\n'
                                                       .encode())
    IN.start_raw_lines_ingest(IN.read_raw_lines_stream(spark, str(landing), 1), C.Rules(),
                              table, ckpt).awaitTermination()
    got = sorted((r.log_date, r.operator_id, r.nb_kills)
                 for r in IN.read_ingested(spark, table, raw_lines=True).collect())
    assert got == [(dt.date(2024, 10, 26), 14, 1), (dt.date(2024, 10, 27), 24, 2),
                   (dt.date(2024, 10, 27), 253, 4)]


def test_board_export_writes_one_headered_file_per_date(spark, tmp_path):
    from killboard.sources import csv_files
    rows = [(dt.date(2024, 10, 1), 14, "m1", 2.0), (dt.date(2024, 10, 1), 24, "m2", 0.0005),
            (dt.date(2024, 10, 2), 14, "m3", 1 / 3)]
    boards = spark.createDataFrame(
        rows, "board_date date, operator_id smallint, match_id string, nb_kills double")
    out = tmp_path / "boards"
    csv_files.write_daily_board_csvs(spark, boards, str(out))
    # Hidden checksum files that the local file system keeps beside each file are left out.
    names = sorted(p.name for p in out.iterdir() if not p.name.startswith((".", "_")))
    assert names == ["20241001.csv", "20241002.csv"]
    lines = (out / "20241001.csv").read_text().splitlines()
    assert lines[0] == "operator_id,match_id,nb_kills"
    assert sorted(lines[1:]) == ["14,m1,2.0", "24,m2,0.0005"]
    back = csv_files.read_daily_board_csvs(spark, str(out))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_csv_export_keeps_date_folders_open_instead_of_sorting(spark, tmp_path):
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    log = spark.createDataFrame([], C.MATCH_LOG_SCHEMA)
    csv_files.write_log_csv(log, f"{tmp_path}/csv")
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 13
