"""Boards kept current hour by hour: the same whether hours are added one by one, repeated or at once."""

import datetime as dt

from pyspark.sql import functions as F

from killboard.plans import hourly_boards as H
from killboard.plans.log_reports import load_valid_log


def test_batches_repeats_and_catching_up_agree(spark, data_dir, tmp_path):
    log = load_valid_log(spark, f"{data_dir}/sf0.001").where("received_at < '2024-10-16 03:00:00'")
    log = log.where("log_date > '2024-10-14'").cache()
    boards = []
    cuts = [dt.datetime(2024, 10, 1), dt.datetime(2024, 10, 15, 20), dt.datetime(2024, 10, 15, 21),
            dt.datetime(2024, 10, 16, 1), dt.datetime(2024, 10, 17)]
    for name, order in (("whole", [None]), ("parts", [0, 1, 1, 2, 2, 3]), ("repeated", [None, None])):
        path = str(tmp_path / name)
        H.create_store(spark, path)
        for i in order:
            rows = log if i is None else log.where(
                (F.col("received_at") >= F.lit(cuts[i])) & (F.col("received_at") < F.lit(cuts[i + 1])))
            H.add_batch(rows, path)
        boards.append(sorted(map(tuple, H.read_boards(spark, path).collect()), key=str))
    assert boards[0] == boards[1] == boards[2] and len({r[1] for r in boards[0]}) > 5


def test_an_empty_batch_changes_nothing(spark, data_dir, tmp_path):
    H.create_store(spark, str(tmp_path / "store"))
    H.add_batch(load_valid_log(spark, f"{data_dir}/sf0.001").limit(0), str(tmp_path / "store"))
    assert H.read_boards(spark, str(tmp_path / "store")).count() == 0


def test_a_batch_works_out_its_totals_once(spark, data_dir, tmp_path):
    log, reads = load_valid_log(spark, f"{data_dir}/sf0.001").limit(500).localCheckpoint(), \
        spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    H.create_store(spark, str(tmp_path / "store"))
    H.add_batch(log.mapInArrow(counted, log.schema), str(tmp_path / "store"))
    # Hours are looked up five times and each board adds up the rows once.
    assert reads.value <= 7 * 500, reads.value / 500
