"""Re-sent blocks against a comparison of all windows of small made-up files."""

import random

import pytest

from killboard.operators.resent_lines import resent_line_blocks


def plain(files, n):
    out = []
    for name, lines in files.items():
        texts = [t.removesuffix("\r") for _, t in lines]
        earlier = {tuple(x.removesuffix("\r") for _, x in other[i:i + n])
                   for f, other in files.items() if f < name for i in range(len(other) - n + 1)}
        hit = sorted({i + k for i in range(len(texts) - n + 1) if tuple(texts[i:i + n]) in earlier
                      for k in range(n)})
        start = None
        for i in hit:
            start = i if start is None else start
            if i + 1 not in hit:
                out.append((name, lines[start][0], lines[i][0], i - start + 1))
                start = None
    return sorted(out)


@pytest.mark.parametrize("stretch", [7, 10_000])
def test_runs_equal_those_of_all_windows(spark, stretch):
    rng = random.Random(6)
    files = {}
    for f in range(9):
        texts = [rng.choice(["", "a", "b\r", "b", "c\r\r"]) for _ in range(rng.choice([0, 2, 40]))]
        if files:
            other = rng.choice(list(files.values()))
            texts += [t for _, t in other[rng.randrange(5):]]
        files[f"f{rng.randrange(100)}-{f}"] = [(3 * i + 1, t) for i, t in enumerate(texts)]
    rows = [(f, i, t) for f, lines in files.items() for i, t in lines]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    found = sorted(map(tuple, resent_line_blocks(lines, 3, stretch).collect()))
    assert found == plain(files, 3) and found


def test_no_lines_have_no_blocks(spark):
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert resent_line_blocks(lines).count() == 0
