"""Jobs about players: ratings against a direct solution, estimates, and busy players and matches."""

import datetime as dt
import os

import numpy as np
import pytest
from killboard.operators.ratings import player_operator_ratings
from killboard.plans import boards as B
from killboard.sources import board_store as S
from killboard.sources import tables as T

NOON = dt.datetime(2024, 10, 20, 12)


def direct_ratings(rows, penalty):
    """The same minimum from the whole system of equations at once."""
    operators, players = (sorted({r[k] for r in rows}) for k in (1, 0))
    a = np.zeros((len(rows), len(operators) + len(players)))
    for i, (p, o, _) in enumerate(rows):
        a[i, operators.index(o)] = a[i, len(operators) + players.index(p)] = 1
    left = a.T @ a
    left[len(operators):, len(operators):] += penalty * np.eye(len(players))
    x = np.linalg.solve(left, a.T @ np.array([float(k) for *_, k in rows]))
    mean = x[:len(operators)].mean()
    return ({("operator", str(o)): v for o, v in zip(operators, x)}
            | {("player", p): v + mean for p, v in zip(players, x[len(operators):])})


@pytest.mark.parametrize("penalty", [0.5, 10.0])
def test_ratings_equal_the_direct_solution(spark, penalty):
    rng = np.random.default_rng(3)
    rows = [(f"p{rng.integers(0, 30) if i % 3 else 0}", int(rng.choice([14, 24, 30, 300])),
             int(rng.integers(0, 5))) for i in range(900)]
    log = spark.createDataFrame(rows, "player_id string, operator_id smallint, nb_kills smallint")
    found = player_operator_ratings(log, penalty).collect()
    want = direct_ratings(rows, penalty)
    assert {(r.kind, r.id) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        own = [k for p, o, k in rows if r.id in (p, str(o))]
        assert r.adjusted_kills == pytest.approx(want[r.kind, r.id], abs=1e-9)
        assert (r.n_rows, r.mean_kills) == (len(own), pytest.approx(np.mean(own)))


def test_ratings_of_an_empty_log(spark):
    log = spark.createDataFrame([], "player_id string, operator_id smallint, nb_kills smallint")
    assert player_operator_ratings(log).count() == 0


def test_raw_files_leave_dated_reports(spark, data_dir, tmp_path):
    root, reports = f"{data_dir}/sf0.001", tmp_path / "reports"
    reports.mkdir()
    (reports / "match_top10_20200101.txt").write_text("kept")
    lines, rules = T.read_log_lines(spark, root), T.load_rules(spark, root)
    lines = lines.where("file_name rlike '2024102[5-7]'").union(
        spark.createDataFrame([("collector-1/matches_20241101.log", 1, "")], lines.schema))
    store = S.BoardStore(spark, str(tmp_path / "store"))
    run = lambda: sorted(map(tuple, B.process_raw_log_files(
        spark, lines, rules, store, str(reports)).collect()), key=str)
    first = run()
    texts = {p.name: p.read_text() for p in reports.glob("*.txt")}
    days = ["20241025", "20241026", "20241027", "20241101"]
    assert set(texts) == {f"{n}_{d}.txt" for d in days for n in ("operator_top100", "match_top10")} \
        | {"match_top10_20200101.txt"}
    board = [r for r in first if r[0] == dt.date(2024, 11, 1) and r[1] == "match"]
    assert texts["match_top10_20241101.txt"].splitlines() == [
        f"{match}:{kills:.0f}" for *_, match, kills, _ in sorted(board, key=lambda r: r[3])]
    assert len(texts["match_top10_20241101.txt"].splitlines()) == 10
    assert run() == first and {p.name: p.read_text() for p in reports.glob("*.txt")} == texts
