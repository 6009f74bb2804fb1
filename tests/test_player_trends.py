"""Retention, players online, changes of form, groups and erasure on small logs made up for the tests."""

import datetime as dt
import os
import random

import pytest

from killboard import config as C
from killboard.operators import player_trends as T
from killboard.operators.validation import validate_log
from killboard.plans.boards import store_daily_boards, store_entries
from killboard.plans.erasure import erase_players
from killboard.sources.board_store import MATCH, BoardStore

NOON = dt.datetime(2024, 10, 20, 12)
HOUR, MICRO = dt.timedelta(hours=1), dt.timedelta(microseconds=1)


def day(n):
    return dt.date(2024, 10, n)


def test_retention_counts_dates_without_newcomers_or_returns(spark):
    rows = [("a", day(1)), ("a", day(1)), ("b", day(1)), ("a", day(3)), ("c", day(4))]
    log = spark.createDataFrame(rows, "player_id string, log_date date")
    assert sorted(map(tuple, T.player_retention(log).collect())) == [
        (day(1), day(1), 2, 2, 1.0), (day(1), day(3), 2, 1, 0.5), (day(1), day(4), 2, 0, 0.0),
        (day(4), day(4), 1, 1, 1.0)]
    assert T.player_retention(log.limit(0)).count() == 0


def online(spark, sessions):
    frame = spark.createDataFrame(sessions, "started_at timestamp, ended_at timestamp")
    return {r.hour_start: (r.peak_players, r.player_hours)
            for r in T.peak_concurrent_players(frame).collect()}


def test_both_ends_of_a_session_count_as_online(spark):
    touching = [(NOON, NOON + HOUR / 2), (NOON + HOUR / 2, NOON + HOUR)]
    assert online(spark, touching) == {NOON: (2, 1.0), NOON + HOUR: (1, 0.0)}
    apart = [(NOON, NOON + HOUR / 2), (NOON + HOUR / 2 + MICRO, NOON + HOUR - MICRO)]
    assert online(spark, apart) == {NOON: (1, pytest.approx(1.0))}
    assert online(spark, [(NOON, NOON)] * 3) == {NOON: (3, 0.0)}
    assert online(spark, []) == {}


def test_players_online_equal_a_count_at_every_instant(spark):
    rng = random.Random(5)
    starts = [NOON + dt.timedelta(minutes=rng.randrange(0, 300)) for _ in range(150)]
    sessions = [(s, s + dt.timedelta(minutes=rng.choice([0, 1, 20, 60, 200]))) for s in starts]
    found = online(spark, sessions)
    want = {}
    for minute in range(0, 600):
        at = NOON + dt.timedelta(minutes=minute)
        n = sum(s <= at <= e for s, e in sessions)
        if n:
            hour = at.replace(minute=0)
            want[hour] = max(want.get(hour, 0), n)
    assert {h: n for h, (n, _) in found.items()} == want
    assert sum(h for _, h in found.values()) == pytest.approx(
        sum((e - s) / HOUR for s, e in sessions))


def test_form_changes_equal_trying_every_split(spark):
    rng = random.Random(7)
    rows = [(p, NOON + rng.randrange(0, 12) * HOUR / 4, rng.choice([0, 1, 1, 4]))
            for p in "abcdef" for _ in range(20)]
    rows += [("one time", NOON, 1), ("one time", NOON, 4), ("even", NOON, 2), ("even", NOON + HOUR, 2)]
    log = spark.createDataFrame(rows, "player_id string, received_at timestamp, nb_kills smallint")
    found = {r.player_id: r for r in T.player_form_changes(log).collect()}
    assert set(found) == set("abcdef") | {"even"}
    for player, r in found.items():
        own = [(t, k) for p, t, k in rows if p == player]
        sides = lambda at: ([k for t, k in own if t < at], [k for t, k in own if t >= at])
        def strength(at):
            b, a = sides(at)
            return len(a) * len(b) / len(own) * (sum(a) / len(a) - sum(b) / len(b)) ** 2
        before, after = sides(r.changed_at)
        assert (r.n_before, r.n_after) == (len(before), len(after))
        assert r.mean_before == pytest.approx(sum(before) / len(before))
        assert r.mean_after == pytest.approx(sum(after) / len(after))
        best = max(strength(t) for t in {t for t, _ in own} if t > min(own)[0])
        assert r.strength == pytest.approx(best) == pytest.approx(strength(r.changed_at))
    assert T.player_form_changes(log.limit(0)).count() == 0


def matches_log(spark, played):
    rows = [(p, m) for p, own in played.items() for m in own] * 2
    return spark.createDataFrame(rows, "player_id string, match_id string")


def test_erasure_mends_only_the_dates_it_touches(spark, tmp_path):
    player = lambda c: f"{c * 8}-0000-4000-8000-{c * 12}"
    row = lambda p, m, d: (p, player(m), 14, 3, day(d), NOON)
    asked = player("a")
    own = [row(asked, "1", 1), row(f"\t{asked.upper()} ", "1", 1), row(asked, "2", 2)]
    others = [row(player("b"), "1", 1), row(player("b"), "1", 1), row(None, "1", 2),
              row("not-a-uuid", "3", 3), row(player("c"), "3", 3)]
    log = spark.createDataFrame(own + others, C.MATCH_LOG_SCHEMA)
    requests = spark.createDataFrame([(asked,), (None,), (asked,)], "player_id string")
    rules, store = C.Rules(operator_ids=(14,)), BoardStore(spark, str(tmp_path / "store"))
    store_daily_boards(store, validate_log(log, rules))
    untouched = f"{store.path(MATCH)}/board_date=2024-10-03"
    files = sorted(os.listdir(untouched))
    boards = lambda: sorted(map(tuple, store_entries(store).collect()), key=str)

    kept = erase_players(log, requests, rules, store, str(tmp_path / "first"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(others, key=str)
    after = boards()
    assert {(b[0], b[1], b[4]) for b in after} == {
        (board, day(d), player(m)) for board in ("operator", "match") for d, m in ((1, "1"), (3, "3"))}
    assert sorted(os.listdir(untouched)) == files

    again = erase_players(kept, requests, rules, store, str(tmp_path / "second"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(others, key=str)
    assert boards() == after


def test_requests_for_erasure_are_read_once(spark, tmp_path):
    reads = tmp_path / "reads"
    reads.mkdir()

    def noted(parts):
        for i, part in enumerate(parts):
            (reads / f"{random.SystemRandom().random()}-{i}").touch()
            yield part
    asked, other = (f"{c * 8}-0000-4000-8000-{c * 12}" for c in "ab")
    log = spark.createDataFrame([(p, asked, 14, 3, day(1), NOON) for p in (asked, other)], C.MATCH_LOG_SCHEMA)
    requests = spark.createDataFrame([(asked,)], "player_id string").coalesce(1).mapInArrow(
        noted, "player_id string")
    kept = erase_players(log, requests, C.Rules(), BoardStore(spark, f"{tmp_path}/store"), f"{tmp_path}/log")
    assert [r.player_id for r in kept.collect()] == [other]
    assert len(list(reads.iterdir())) == 1


def test_form_changes_shuffle_the_rows_once_for_all_steps(spark):
    rows = spark.range(10).selectExpr("string(id % 2) player_id", "timestamp_seconds(id) received_at",
                                      "smallint(id % 5) nb_kills")
    plan = T.player_form_changes(rows)._jdf.queryExecution().executedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "Window" in line and "received_at" in line)
    depth = plan[at].index("Window")
    below = [line for line in plan[at + 1:at + 12] if "Exchange" in line and line.index("Exchange") > depth]
    assert len(below) == 1
