"""The command line drives the same jobs end to end."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from killboard import cli
from killboard.sources import csv_files, reports
from killboard.sources.board_store import MATCH, OPERATOR, BoardStore


def test_generate_then_process_then_backfill(spark, data_dir, tmp_path):
    out = str(tmp_path / "generated")
    cli.main(["generate-matches", "--out", out, "--matches", "40", "--corruption", "0.01",
              "--day", "2024-10-27"], spark)
    log = csv_files.read_log_csv(spark, out)
    assert log.select("match_id").distinct().count() >= 40
    assert log.select("log_date").distinct().first()[0] == dt.date(2024, 10, 27)

    tables = tmp_path / "tables"
    tables.mkdir()
    (log.withColumn("received_at", F.to_timestamp("log_date"))
     .select("player_id", "match_id", "operator_id", "nb_kills", "log_date", "received_at")
     .write.parquet(str(tables / "match_log.parquet")))
    shutil.copy(f"{data_dir}/sf0.001/operator_catalogue.parquet",
                tables / "operator_catalogue.parquet")
    store, out_reports = str(tmp_path / "store"), str(tmp_path / "reports")
    cli.main(["process", "--tables", str(tables), "--store", store, "--reports", out_reports,
              "--day", "2024-10-27"], spark)
    assert len(reports.read_report(spark, f"{out_reports}/match_report_20241027")) == 10
    assert len(reports.read_report(spark, f"{out_reports}/operator_report_20241027")) > 0

    cli.main(["backfill", "--tables", str(tables), "--store", store], spark)
    dates = {r.board_date for r in BoardStore(spark, store).read(MATCH).collect()}
    assert dates == {dt.date(2024, 10, 17) + dt.timedelta(days=i) for i in range(10)} | {
        dt.date(2024, 10, 27)}
    assert BoardStore(spark, store).read(OPERATOR).count() > 0


def test_raw_log_files_give_dated_reports(spark, tmp_path):
    store, out = str(tmp_path / "store"), tmp_path / "reports"
    player, match = "0a1b2c3d-0000-4000-8000-00000000000{}", "0a1b2c3d-1111-4111-9111-11111111111{}"
    for day in (1, 2):  # made-up log lines
        log = tmp_path / f"day{day}.log"
        log.write_text(f"{player.format(1)},{match.format(day)},14,{day}\nbroken,line\n")
        cli.main(["process", "--log", str(log), "--store", store, "--reports", str(out),
                  "--day", f"2024-10-0{day}"], spark)
    assert sorted(p.name for p in out.iterdir()) == [
        "match_report_20241001", "match_report_20241002",
        "operator_report_20241001", "operator_report_20241002"]
    assert {r.match_id: r.nb_kills for r in BoardStore(spark, store).read(MATCH).collect()} == {
        match.format(1): 1, match.format(2): 2}
