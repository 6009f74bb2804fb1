"""Physical plans: the shapes that keep the jobs cheap at scale."""

from killboard.plans import log_reports as R


def plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_operator_board_limits_before_the_exchange(spark, data_dir):
    text = plan(R.operator_top_100(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_match_board_is_a_take_ordered(spark, data_dir):
    text = plan(R.match_top_10(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text


def test_validation_reaches_the_scan(spark, data_dir):
    text = plan(R.validate_log(spark, f"{data_dir}/sf0.001"))
    pushed = text.split("PushedFilters: ")[1].split("\n")[0]
    assert "IsNotNull(player_id)" in pushed and "IsNotNull(nb_kills)" in pushed
    assert "In(operator_id" in pushed
    assert "GreaterThanOrEqual(nb_kills,0)" in pushed


def test_no_python_in_the_core_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (R.operator_top_100, R.match_top_10, R.match_summary, R.player_career_stats,
                R.daily_ingest_quality, R.profile_log):
        text = plan(job(spark, root))
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(R.profile_kill_histogram(spark, f"{data_dir}/sf0.001"))
    assert "received_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_match_score_aggregates_partially_before_each_exchange(spark, data_dir):
    text = plan(R.best_player_kills_per_match(spark, f"{data_dir}/sf0.001"))
    exchanges = [line for line in text.splitlines() if "hashpartitioning(" in line]
    assert any("match_id" in e and "player_id" in e for e in exchanges)
    assert "partial_sum" in text and "partial_max" in text
