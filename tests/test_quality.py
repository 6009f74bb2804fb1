"""Distinct rows of the log are counted in tasks of bounded size."""

import datetime as dt

import pytest

from killboard import config as C
from killboard.operators import quality as Q

DAY = dt.date(2024, 5, 1)
AT = dt.datetime(2024, 5, 1, 12)


@pytest.fixture
def log(spark):
    """60 copies of one row, two rows of nulls and 30 single rows."""
    rows = [("a", "m", 1, 1, DAY, AT)] * 60 + [(None, None, None, None, DAY, AT)] * 2
    return spark.createDataFrame(rows + [(f"p{i}", "m", 1, 1, DAY, AT) for i in range(30)],
                                 C.MATCH_LOG_SCHEMA)


@pytest.mark.parametrize("per_bucket", [1, 8192])
def test_copies_are_counted_in_crowded_and_other_ranges(log, monkeypatch, per_bucket):
    monkeypatch.setattr(Q, "ROWS_PER_BUCKET", per_bucket)
    copies = {r.player_id: r.copies for r in Q.distinct_rows(log).collect()}
    assert copies == {"a": 60, None: 2, **{f"p{i}": 1 for i in range(30)}}


def test_rows_are_dealt_out_before_they_are_grouped(log, capsys):
    Q.distinct_rows(log).explain()
    assert "REPARTITION_BY_COL" in capsys.readouterr().out
