"""Raw log lines: parsing, validity and reject reasons."""

import datetime as dt

from killboard.functions import lines as LN
from killboard.plans.ingest import raw_line_rejects

P = "00000000-0000-4000-8000-000000000001"
M = "aaa00000-0000-4000-8000-000000000000"

# Deliberately damaged lines, made up for the test: (line, expected reason or None if kept).
CASES = [
    (f"{P},{M},253,4", None),
    (f"{P},{M},14,1,x,y", None),
    (f"{P},{M},14", "too_few_fields"),
    (f"{P},{M},14,-1", "kills_out_of_range"),
    (f"{P},{M},14,200", "kills_out_of_range"),
    (f"{P},{M},300,1", "unknown_operator"),
    (f"{P},{M},abc,1", "null_field"),
    (f"{P},{M.upper()},14,1", "bad_match_id"),
    ("ABCDEF00-0000-4000-8000-000000000001," + M + ",14,1", "bad_player_id"),
    ("player_id,match_id,operator_id,nb_kills", "null_field"),
    ("", "blank"),
    ("\r", "blank"),
    (f'"{P}","{M}","14","3"', None),
    (f"{P},{M},14,2\r", None),
    (f"{P},{M},14,+3", None),
    (f"{P},{M},014,03", None),
    (f"{P},{M},14,3.0", "null_field"),
    (f"{P},{M},14, 3", "null_field"),
    (f"{P},{M},14,3 ", "null_field"),
    (f'"{P},{M},14,3', "too_few_fields"),
    (f'{P},{M},14,"3', "too_few_fields"),
    (f'{P},{M},14,3,"abc', "too_few_fields"),
    (f'{P},{M},14,3,"a""bc', "too_few_fields"),
    (f'{P}"x,{M},14,3', "bad_player_id"),
    (f"{P},{M},14,", "null_field"),
    (f'"",{M},14,1', "null_field"),
    (f"{P},{M},99999999999999999999999,1", "null_field"),
    (f"{P} ,{M},14,1", "bad_player_id"),
]


def _lines(spark):
    rows = [("collector-001/matches_20241014.log", i + 1, line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_reject_reasons(spark):
    got = {r.line_no: r.reason for r in raw_line_rejects(_lines(spark), LN.Rules()).collect()}
    expected = {i + 1: reason for i, (_, reason) in enumerate(CASES) if reason}
    assert got == expected


def test_valid_rows_are_typed_and_dated(spark):
    rows = LN.valid_log_rows(LN.parse_lines(_lines(spark))).collect()
    assert len(rows) == sum(1 for _, r in CASES if r is None)
    assert {r.log_date for r in rows} == {dt.date(2024, 10, 14)}
    assert sorted(r.nb_kills for r in rows) == [1, 2, 3, 3, 3, 4]
    assert {r.operator_id for r in rows} == {14, 253}


def test_parsing_is_the_same_from_files_on_disk(spark, tmp_path):
    from killboard.plans.ingest import read_raw_log_files
    folder = tmp_path / "collector-001"
    folder.mkdir()
    text = "\n".join(line for line, _ in CASES) + "\n"
    (folder / "matches_20241014.log").write_bytes(text.encode())
    from_files = LN.valid_log_rows(LN.parse_lines(read_raw_log_files(spark, str(folder))))
    from_table = LN.valid_log_rows(LN.parse_lines(_lines(spark)))
    assert sorted(from_files.collect()) == sorted(from_table.collect())


def test_a_line_is_parsed_before_it_is_filtered(spark):
    parsed = LN.parse_lines(_lines(spark))
    for rows in (LN.valid_log_rows(parsed), parsed.where(LN.reject_reason().isNotNull())):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "Filter" in plan.split("Generate")[0] and "Filter" not in plan.split("Generate")[1]
