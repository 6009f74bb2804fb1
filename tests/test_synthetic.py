"""Properties of the test-data jobs on small logs built here."""

import datetime as dt
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from killboard import config as C
from killboard.functions import validation as V
from killboard.operators import synthetic as G
from killboard.operators.validation import validate_log

UUID = re.compile(C.UUID_V4_PATTERN.replace(r"\z", "$"))


@pytest.fixture(scope="module")
def small_log(spark):
    base = G.generate_match_log(spark, 40, seed=7)
    # Copies: every row of one match five more times, as re-sent batches would add.
    hot = base.where(F.col("match_id") == base.first().match_id)
    for _ in range(5):
        base = base.unionByName(hot)
    return base.withColumn("received_at", F.lit(dt.datetime(2024, 10, 27, 10)))


def rows_of(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_generated_log_follows_its_rules(spark):
    log = G.generate_match_log(spark, 200, seed=3)
    sizes = [r["count"] for r in log.groupBy("match_id").count().collect()]
    assert len(sizes) == 200
    assert all(C.ROWS_PER_MATCH_LOW <= s <= C.ROWS_PER_MATCH_HIGH for s in sizes)
    assert abs(sum(sizes) / len(sizes) - 55.3) < 3
    assert log.where(~V.is_valid()).count() == 0
    players = log.groupBy("match_id").agg(F.countDistinct("player_id").alias("n")).collect()
    assert max(r.n for r in players) <= 10
    assert G.generate_match_log(spark, 0).count() == 0


def test_generation_does_not_depend_on_partitioning(spark):
    a = G.generate_match_log(spark, 50, seed=5, partitions=1)
    b = G.generate_match_log(spark, 50, seed=5, partitions=7)
    assert rows_of(a, a.columns) == rows_of(b, b.columns)


def test_shuffle_positions_are_a_permutation(spark, small_log):
    out = G.permutation_positions(small_log, seed=11, chunk=3)
    n = small_log.count()
    positions = sorted(r.position for r in out.select("position").collect())
    assert positions == list(range(n))
    cols = small_log.columns
    assert rows_of(out, cols) == rows_of(small_log, cols)


def test_shuffle_is_the_same_under_any_partitioning(spark, small_log):
    cols = ["position"] + small_log.columns
    a = G.permutation_positions(small_log.repartition(1), seed=11, chunk=3)
    b = G.permutation_positions(small_log.repartition(9), seed=11, chunk=3)
    assert rows_of(a, cols) == rows_of(b, cols)
    c = G.permutation_positions(small_log, seed=12, chunk=3)
    assert rows_of(a, cols) != rows_of(c, cols)


def test_corruption_damages_an_exact_count_that_validation_drops(spark, small_log):
    n = small_log.count()
    out = G.inject_corruption(small_log, ratio=0.05, seed=2).cache()
    assert out.count() == n
    damaged = out.where(F.col("kind").isNotNull())
    assert damaged.count() == math.floor(n * 0.05)
    assert set(r.kind for r in damaged.collect()) <= set(range(1, 10))
    assert validate_log(out).count() == n - damaged.count()
    assert validate_log(out).where(F.col("kind").isNotNull()).count() == 0


def test_corruption_ratio_zero_is_identity(spark, small_log):
    out = G.inject_corruption(small_log, ratio=0.0)
    assert rows_of(out.drop("kind"), small_log.columns) == rows_of(small_log, small_log.columns)


def test_pseudonyms_are_uuid_v4_and_one_to_one(spark, small_log):
    with_null = small_log.unionByName(small_log.limit(1).withColumn("match_id", F.lit(None)))
    out = G.pseudonymise_match_ids(with_null, "secret-a")
    pairs = set(zip([r.match_id for r in with_null.collect()], [r.match_id for r in out.collect()]))
    olds = {o for o, _ in pairs}
    assert len(pairs) == len(olds)
    news = {n for o, n in pairs if o is not None}
    assert len(news) == len(olds - {None})
    assert all(UUID.match(x) for x in news)
    assert (None, None) in pairs
    again = G.pseudonymise_match_ids(with_null, "secret-a")
    other = G.pseudonymise_match_ids(with_null, "secret-b")
    assert [r.match_id for r in again.collect()] == [r.match_id for r in out.collect()]
    assert not (news & {r.match_id for r in other.collect()})


def test_sample_keeps_whole_matches(spark):
    log = G.generate_match_log(spark, 2000, seed=9)
    sample = G.sample_matches(log, 0.05, seed=1)
    chosen = {r.match_id for r in sample.select("match_id").distinct().collect()}
    full = log.where(F.col("match_id").isin(list(chosen)))
    assert full.count() == sample.count()
    expected, sd = 2000 * 0.05, math.sqrt(2000 * 0.05 * 0.95)
    assert abs(len(chosen) - expected) <= 4 * sd


def test_backfill_copies_change_ids_per_day_only(spark, small_log):
    from killboard.operators import leaderboards as L
    valid = validate_log(small_log)
    days = [dt.date(2024, 10, 17) + dt.timedelta(days=i) for i in range(10)]
    ops, matches = G.backfill_copies(L.operator_board(valid), L.match_board(valid), days, "s")
    assert ops.select("board_date").distinct().count() == 10
    per_day = ops.groupBy("board_date").agg(F.countDistinct("match_id").alias("n")).collect()
    assert len({r.n for r in per_day}) == 1
    assert ops.select("match_id").distinct().count() == per_day[0].n * 10
    joined = matches.join(ops.select("board_date", "match_id").distinct(),
                          ["board_date", "match_id"], "left_semi")
    assert joined.count() > 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_heavy_hitters_meet_their_bounds(spark, data_dir, dataset):
    from killboard.plans.synthetic import approx_top_players_by_rows
    from killboard.sources import tables as T
    root = f"{data_dir}/{dataset}"
    valid = validate_log(T.read_match_log(spark, root), T.load_rules(spark, root))
    exact = {r.player_id: r["count"] for r in valid.groupBy("player_id").count().collect()}
    n = sum(exact.values())
    est = {r.player_id: r.est_rows for r in approx_top_players_by_rows(spark, root).collect()}
    assert len(est) <= 100
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(est)
    assert all(abs(e - exact[p]) <= 0.001 * n for p, e in est.items())


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_counts_and_quantiles_meet_their_bounds(spark, data_dir, dataset):
    from killboard.plans.synthetic import (approx_distinct_players_per_day,
                                           approx_rows_per_match_quantiles)
    from killboard.sources import tables as T
    root = f"{data_dir}/{dataset}"
    valid = validate_log(T.read_match_log(spark, root), T.load_rules(spark, root))
    exact = {r.log_date: (r.p, r.m) for r in valid.groupBy("log_date").agg(
        F.countDistinct("player_id").alias("p"), F.countDistinct("match_id").alias("m")).collect()}
    for r in approx_distinct_players_per_day(spark, root).collect():
        p, m = exact[r.log_date]
        assert abs(r.n_players_est - p) <= 0.05 * p
        assert abs(r.n_matches_est - m) <= 0.05 * m
    sizes = {}
    for r in valid.groupBy("log_date", "match_id").count().collect():
        sizes.setdefault(r.log_date, []).append(r["count"])
    for r in approx_rows_per_match_quantiles(spark, root).collect():
        counts = sorted(sizes[r.log_date])
        n = len(counts)
        ranks = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ranks and min(abs(k - r.p * n) for k in ranks) <= 0.01 * n + 1


def test_new_rows_never_reorder_old_ones(spark, small_log):
    """The order follows the rows alone, whatever number of buckets their count calls for."""
    half = small_log.where(F.xxhash64("match_id", "player_id") % 2 == 0)
    places = lambda rows, buckets: [tuple(r)[1:] for r in
                                    G.permutation_positions(rows, 5, buckets).orderBy("position").collect()]
    part, whole = places(half, 64), places(small_log, 1024)
    kept = set(part)
    assert [r for r in whole if r in kept] == part


def test_only_rows_near_the_cut_are_put_in_order(spark, small_log, monkeypatch):
    ordered = []
    real = G.permutation_positions

    def counted(rows, *args, **kwargs):
        ordered.append(rows.count())
        return real(rows, *args, **kwargs)

    monkeypatch.setattr(G, "permutation_positions", counted)
    n = small_log.count()
    assert G.inject_corruption(small_log, 0.01, seed=3).where("kind is not null").count() == n // 100
    assert ordered[0] < n * 0.02 + 10


def test_copies_of_one_row_are_damaged_one_by_one(spark):
    row = G.generate_match_log(spark, 1).limit(1).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(5000))))
    kinds = G.inject_corruption(row.drop("copy"), 0.5).groupBy("kind").count().collect()
    counts = {r.kind: r["count"] for r in kinds}
    assert counts.pop(None) == 2500 and sum(counts.values()) == 2500 and min(counts.values()) > 200


def test_ordinary_rows_are_shuffled_once(small_log, capsys):
    G.permutation_positions(small_log, seed=11).explain()
    plan = capsys.readouterr().out
    ordinary = plan[plan.index("Union"):].split("\n   :- ")[1]
    keys = [line for line in ordinary.splitlines() if "hashpartitioning" in line]
    assert any("_offset" in line for line in keys)
    assert not any("player_id" in line for line in keys)
