"""Streaming jobs over files that land in a folder, stopped and restarted."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators import synthetic as G
from killboard.operators.validation import validate_log
from killboard.plans import boards as B
from killboard.sources import board_store as S
from killboard.sources.files import date_folders_in_order
from killboard.streaming import aggregates as AG
from killboard.streaming import ingest as IN


@pytest.fixture(scope="module")
def batches(spark):
    """Three arrival batches of a small log with damaged rows and late rows."""
    log = G.generate_match_log(spark, 30, seed=4)
    log = G.inject_corruption(log.withColumn("received_at", F.lit(None).cast("timestamp")),
                              0.05, seed=4).drop("kind")
    part = G.uniform(4, "arrival", F.col("player_id"), F.col("match_id"), F.col("nb_kills"))
    day = F.when(part < 0.4, 0).when(part < 0.8, 1).otherwise(2)
    log = (log.withColumn("_b", day)
           .withColumn("log_date", F.date_sub(F.lit(dt.date(2024, 10, 27)), (F.col("_b") == 0).cast("int")))
           .withColumn("received_at", F.timestamp_seconds(F.lit(1729987200) + F.col("_b") * 3600)))
    return [log.where(F.col("_b") == b).drop("_b").select(*C.MATCH_LOG_SCHEMA.fieldNames())
            for b in range(3)]


def land(batch, folder):
    batch.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_a_restart(spark, batches, tmp_path):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    land(batches[0], landing)
    land(batches[1], landing)
    IN.start_log_ingest(IN.read_log_stream(spark, landing, 1), C.Rules(), table, ckpt)\
        .awaitTermination()
    land(batches[2], landing)
    IN.start_log_ingest(IN.read_log_stream(spark, landing, 1), C.Rules(), table, ckpt)\
        .awaitTermination()
    # A third start with nothing new adds nothing.
    IN.start_log_ingest(IN.read_log_stream(spark, landing, 1), C.Rules(), table, ckpt)\
        .awaitTermination()
    whole = batches[0].unionByName(batches[1]).unionByName(batches[2])
    got = IN.read_ingested(spark, table)
    assert sorted(got.collect()) == sorted(validate_log(whole).collect())


def test_live_boards_equal_batch_boards(spark, batches, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    store = S.BoardStore(spark, str(tmp_path / "store"))

    def catch_up():
        IN.start_log_ingest(IN.read_log_stream(spark, landing, 1), C.Rules(), table,
                            str(tmp_path / "ingest")).awaitTermination()
        AG.start_boards(spark, table, store, str(tmp_path / "boards")).awaitTermination()

    for b in batches[:2]:
        land(b, landing)
    catch_up()
    land(batches[2], landing)
    catch_up()
    whole = validate_log(batches[0].unionByName(batches[1]).unionByName(batches[2]))
    for board, expected in ((S.OPERATOR, B.daily_operator_boards(whole)),
                            (S.MATCH, B.daily_match_boards(whole))):
        expected = expected.drop("rank")
        got = store.read(board).select(*expected.columns)
        assert sorted(got.collect()) == sorted(expected.collect())


def test_match_scores(spark):
    early, late = dt.datetime(2024, 10, 27, 8), dt.datetime(2024, 10, 27, 9)
    rows = spark.createDataFrame(
        [("m", "a", 3, early), ("m", "a", 2, late), ("m", "b", 4, early), ("n", "b", 0, early)],
        "match_id string, player_id string, nb_kills smallint, received_at timestamp")
    assert sorted(map(tuple, AG.match_scores(rows).collect())) == [
        ("m", 3, 5, 9, late), ("n", 1, 0, 0, early)]


def test_live_match_scores_survive_a_repeated_batch(spark, batches, tmp_path):
    landing, sums, ckpt = (str(tmp_path / x) for x in ("landing", "sums", "ckpt"))

    def catch_up():
        AG.start_match_scores(IN.read_log_stream(spark, landing, 1), C.Rules(), sums, ckpt)\
            .awaitTermination()
        return sorted(AG.read_match_scores(spark, sums).collect())

    for b in batches[:2]:
        land(b, landing)
    first_two = validate_log(batches[0].unionByName(batches[1]))
    assert catch_up() == sorted(AG.match_scores(first_two).collect())
    # Without its commit, the last batch runs again, as after a failure.
    commits = tmp_path / "ckpt" / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)
    land(batches[2], landing)
    whole = validate_log(first_two.unionByName(batches[2]))
    assert catch_up() == sorted(AG.match_scores(whole).collect())


def test_counts_survive_a_restart(spark, batches, tmp_path):
    landing = str(tmp_path / "landing")
    kinds = {"hours": (AG.hourly_kill_counts, ["window_start", "operator_id"]),
             "days": (AG.daily_ingest_counts, ["log_date"])}
    for part in (batches[:2], batches[2:]):
        for b in part:
            land(b, landing)
        for name, (count, _) in kinds.items():
            AG.start_counts(count(IN.read_log_stream(spark, landing, 1), C.Rules()),
                            str(tmp_path / name), str(tmp_path / f"{name}-ckpt")).awaitTermination()
    whole = batches[0].unionByName(batches[1]).unionByName(batches[2])
    for name, (count, keys) in kinds.items():
        got = AG.read_counts(spark, str(tmp_path / name), keys)
        assert sorted(got.collect()) == sorted(count(whole, C.Rules()).collect())
    hours = AG.read_counts(spark, str(tmp_path / "hours"), kinds["hours"][1])
    assert hours.select("window_start").distinct().count() == 3


@pytest.mark.parametrize("rows", [0, 1])
def test_tables_without_valid_rows_read_as_empty(spark, batches, tmp_path, rows):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    land(batches[0].limit(rows).withColumn("nb_kills", F.lit(99).cast("smallint")), landing)
    IN.start_log_ingest(IN.read_log_stream(spark, landing), C.Rules(), table, ckpt).awaitTermination()
    found = IN.read_ingested(spark, table)
    assert found.count() == 0 and found.schema.names == C.MATCH_LOG_SCHEMA.names
    assert AG.match_scores(found).count() == 0
    AG.start_match_scores(IN.read_log_stream(spark, landing), C.Rules(), str(tmp_path / "sums"),
                          str(tmp_path / "sums-ckpt")).awaitTermination()
    assert AG.read_match_scores(spark, str(tmp_path / "sums")).count() == 0


@pytest.mark.parametrize("lines", ["", "not,a,log,row\n"])
def test_raw_files_without_valid_rows_read_as_empty(spark, tmp_path, lines):
    landing, table, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "matches_20241027.log").write_text(lines)
    IN.start_raw_lines_ingest(IN.read_raw_lines_stream(spark, landing), C.Rules(), table, ckpt)\
        .awaitTermination()
    assert IN.read_ingested(spark, table, raw_lines=True).count() == 0


def test_folders_are_streamed_by_name_and_written_unsorted(spark, tmp_path):
    landing, seen = f"{tmp_path}/landing", []
    for day in ("2024-10-03", "2024-10-01", "2024-10-02"):
        rows = spark.createDataFrame([(None, None, 14, 1, dt.date.fromisoformat(day), None)], C.MATCH_LOG_SCHEMA)
        rows.coalesce(1).write.parquet(f"{landing}/arrived={day}")
    date_folders_in_order(spark, landing)
    stream = IN.read_log_stream(spark, landing, 1)
    (stream.writeStream.foreachBatch(lambda b, _: seen.extend(r.log_date.day for r in b.collect()))
     .option("checkpointLocation", f"{tmp_path}/seen").trigger(availableNow=True).start().awaitTermination())
    assert seen == [1, 2, 3]
    spark.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    IN.start_log_ingest(stream, C.Rules(), f"{tmp_path}/table", f"{tmp_path}/ingest").awaitTermination()
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 13
