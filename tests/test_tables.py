"""Readers and the rules taken from the operator catalogue."""

from pyspark.sql import functions as F

from killboard import config as C
from killboard.operators.validation import filter_known_operator
from killboard.sources import tables as T


def test_catalogue_ids_become_the_rules(spark, data_dir):
    rules = T.load_rules(spark, f"{data_dir}/sf0.001")
    assert rules.operator_ids == C.DEFAULT_OPERATOR_IDS


def test_a_large_catalogue_validates(spark):
    big = spark.range(1, 40_000).select(F.col("id").alias("operator_id"))
    rules = T.catalogue_rules(big.where("operator_id <= 10001 or operator_id > 32767"))
    assert rules.operator_ids == tuple(range(1, 10_002))
    rows = spark.createDataFrame([(10_001,), (10_002,)], "operator_id short")
    assert [r.operator_id for r in filter_known_operator(rows, rules).collect()] == [10_001]


def test_tables_are_read_with_their_declared_types(spark, data_dir):
    log = T.read_match_log(spark, f"{data_dir}/sf0.001")
    assert log.schema == C.MATCH_LOG_SCHEMA
    assert T.read_operator_board_history(spark, f"{data_dir}/sf0.001").schema == \
        C.OPERATOR_BOARD_SCHEMA
