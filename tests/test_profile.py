"""The one-pass profile agrees with the single profile jobs."""

import pytest

from killboard.operators import profiling as P
from killboard.operators.validation import validate_log
from killboard.sources import tables as T


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_profile_log_sections(spark, data_dir, dataset):
    root = f"{data_dir}/{dataset}"
    raw, rules = T.read_match_log(spark, root), T.load_rules(spark, root)
    valid = validate_log(raw, rules)
    rows = P.profile_log(raw, rules).collect()
    section = {}
    for r in rows:
        section.setdefault(r.section, {})[r.key] = r.value
    shape = {r.stage: r.n_rows for r in P.profile_shape(raw, rules).collect()}
    assert section["shape"] == {"raw_rows": shape["raw"], "valid_rows": shape["valid"],
                                "n_columns": 6.0}
    assert section["null_count"] == {r.column_name: r.n_nulls
                                     for r in P.profile_null_counts(raw).collect()}
    assert section["operator_rows"] == {str(r.operator_id): r.n_rows
                                        for r in P.profile_operator_counts(valid).collect()}
    means = {str(r.operator_id): r.mean_kills for r in P.profile_operator_mean_kills(valid).collect()}
    assert section["operator_mean_kills"] == pytest.approx(means)
    assert section["kill_histogram"] == {str(r.nb_kills): r.n_rows
                                         for r in P.profile_kill_histogram(valid).collect()}
    assert section["match_size_histogram"] == {
        str(r.n_rows): r.n_matches for r in P.profile_match_size_histogram(valid).collect()}
    counts = P.profile_distinct_counts(valid).first()
    assert section["distinct_counts"] == {"n_matches": counts.n_matches,
                                          "n_players": counts.n_players}
    stats = P.profile_match_size_stats(valid).first()
    assert section["match_size_stats"] == pytest.approx({
        "mean_rows": stats.mean_rows, "std_rows": stats.std_rows,
        "min_rows": stats.min_rows, "max_rows": stats.max_rows})


def test_preview_shows_a_few_valid_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    valid = validate_log(T.read_match_log(spark, root), T.load_rules(spark, root))
    shown = P.preview_log(valid, 5)
    assert shown.columns == valid.columns
    assert shown.count() == 5
    assert shown.join(valid, "match_id", "left_anti").count() == 0
    assert P.preview_log(valid.limit(2), 5).count() == 2
