"""Reference SQL (DuckDB dialect) for the log jobs of :mod:`killboard.plans.log_reports`.

Each constant states in plain SQL what the job of the same name returns,
over views named after the tables.  Tests run both and compare.  Top-k
results break ties by ``match_id`` as the jobs do.
"""

UUID_V4_RE = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"

VALID_CONDITION = f"""
    player_id IS NOT NULL AND match_id IS NOT NULL AND operator_id IS NOT NULL
    AND nb_kills IS NOT NULL
    AND regexp_full_match(player_id, '{UUID_V4_RE}')
    AND regexp_full_match(match_id, '{UUID_V4_RE}')
    AND operator_id IN (SELECT operator_id FROM operator_catalogue)
    AND nb_kills BETWEEN 0 AND 4"""

VALID_LOG_CTE = f"valid AS (SELECT * FROM match_log WHERE {VALID_CONDITION})"

VALIDATE_LOG_SQL = f"SELECT * FROM match_log WHERE {VALID_CONDITION}"

FILTER_NOT_NULL_SQL = """
SELECT * FROM match_log
WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND operator_id IS NOT NULL
  AND nb_kills IS NOT NULL"""

FILTER_UUID_V4_SQL = f"""
SELECT * FROM match_log
WHERE regexp_full_match(player_id, '{UUID_V4_RE}') AND regexp_full_match(match_id, '{UUID_V4_RE}')"""

FILTER_KNOWN_OPERATOR_SQL = """
SELECT * FROM match_log WHERE operator_id IN (SELECT operator_id FROM operator_catalogue)"""

FILTER_KILL_RANGE_SQL = "SELECT * FROM match_log WHERE nb_kills BETWEEN 0 AND 4"

AVG_KILLS_PER_MATCH_OPERATOR_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT match_id, operator_id, avg(nb_kills)::DOUBLE AS nb_kills, count(*)::BIGINT AS n_rows
FROM valid GROUP BY match_id, operator_id"""

TOTAL_KILLS_PER_MATCH_PLAYER_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT match_id, player_id, sum(nb_kills)::BIGINT AS nb_kills
FROM valid GROUP BY match_id, player_id"""

BEST_PLAYER_KILLS_PER_MATCH_SQL = f"""
WITH {VALID_LOG_CTE},
totals AS (SELECT match_id, player_id, sum(nb_kills) AS k FROM valid GROUP BY 1, 2)
SELECT match_id, max(k)::BIGINT AS nb_kills FROM totals GROUP BY match_id"""

BEST_PLAYER_PER_MATCH_SQL = f"""
WITH {VALID_LOG_CTE},
totals AS (SELECT match_id, player_id, sum(nb_kills) AS k FROM valid GROUP BY 1, 2),
ranked AS (SELECT *, max(k) OVER (PARTITION BY match_id) AS best,
                  count(*) OVER (PARTITION BY match_id) AS n_players FROM totals)
SELECT match_id, player_id, k::BIGINT AS nb_kills, n_players::BIGINT AS n_players
FROM ranked WHERE k = best"""

OPERATOR_TOP_100_SQL = f"""
WITH {VALID_LOG_CTE},
scores AS (SELECT match_id, operator_id, avg(nb_kills)::DOUBLE AS nb_kills
           FROM valid GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY operator_id
                                        ORDER BY nb_kills DESC, match_id) AS r FROM scores)
SELECT operator_id, r::INT AS rank, match_id, nb_kills FROM ranked WHERE r <= 100"""

MATCH_TOP_10_SQL = f"""
WITH {VALID_LOG_CTE},
totals AS (SELECT match_id, player_id, sum(nb_kills) AS k FROM valid GROUP BY 1, 2),
best AS (SELECT match_id, max(k)::BIGINT AS nb_kills FROM totals GROUP BY 1)
SELECT (row_number() OVER (ORDER BY nb_kills DESC, match_id))::INT AS rank, match_id, nb_kills
FROM best ORDER BY nb_kills DESC, match_id LIMIT 10"""

PROFILE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, count(*)::BIGINT AS n_rows, 6 AS n_columns FROM match_log
UNION ALL
SELECT 'valid', count(*)::BIGINT, 6 FROM match_log WHERE {VALID_CONDITION}"""

PROFILE_NULL_COUNTS_SQL = """
SELECT 'player_id' AS column_name, 1 AS position, count(*) FILTER (WHERE player_id IS NULL)::BIGINT AS n_nulls FROM match_log
UNION ALL SELECT 'match_id', 2, count(*) FILTER (WHERE match_id IS NULL)::BIGINT FROM match_log
UNION ALL SELECT 'operator_id', 3, count(*) FILTER (WHERE operator_id IS NULL)::BIGINT FROM match_log
UNION ALL SELECT 'nb_kills', 4, count(*) FILTER (WHERE nb_kills IS NULL)::BIGINT FROM match_log
UNION ALL SELECT 'log_date', 5, count(*) FILTER (WHERE log_date IS NULL)::BIGINT FROM match_log
UNION ALL SELECT 'received_at', 6, count(*) FILTER (WHERE received_at IS NULL)::BIGINT FROM match_log"""

PROFILE_DISTINCT_OPERATORS_SQL = f"""
WITH {VALID_LOG_CTE}, ops AS (SELECT DISTINCT operator_id FROM valid)
SELECT (row_number() OVER (ORDER BY operator_id))::INT AS rank, operator_id FROM ops"""

PROFILE_OPERATOR_COUNTS_SQL = f"""
WITH {VALID_LOG_CTE}, c AS (SELECT operator_id, count(*)::BIGINT AS n_rows FROM valid GROUP BY 1)
SELECT (row_number() OVER (ORDER BY n_rows, operator_id))::INT AS rank, operator_id, n_rows FROM c"""

PROFILE_OPERATOR_MEAN_KILLS_SQL = f"""
WITH {VALID_LOG_CTE},
m AS (SELECT operator_id, avg(nb_kills)::DOUBLE AS mean_kills FROM valid GROUP BY 1)
SELECT (row_number() OVER (ORDER BY mean_kills, operator_id))::INT AS rank, operator_id,
       mean_kills FROM m"""

PROFILE_KILL_HISTOGRAM_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT nb_kills, count(*)::BIGINT AS n_rows FROM valid GROUP BY 1"""

PROFILE_DISTINCT_COUNTS_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT count(DISTINCT match_id)::BIGINT AS n_matches, count(DISTINCT player_id)::BIGINT AS n_players
FROM valid"""

PROFILE_ROWS_PER_MATCH_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT match_id, count(*)::BIGINT AS n_rows FROM valid GROUP BY 1"""

PROFILE_MATCH_SIZE_HISTOGRAM_SQL = f"""
WITH {VALID_LOG_CTE}, s AS (SELECT match_id, count(*)::BIGINT AS n_rows FROM valid GROUP BY 1)
SELECT n_rows, count(*)::BIGINT AS n_matches FROM s GROUP BY 1"""

PROFILE_MATCH_SIZE_STATS_SQL = f"""
WITH {VALID_LOG_CTE}, s AS (SELECT match_id, count(*) AS n_rows FROM valid GROUP BY 1)
SELECT count(*)::BIGINT AS n_matches, avg(n_rows)::DOUBLE AS mean_rows,
       stddev_samp(n_rows)::DOUBLE AS std_rows, min(n_rows)::BIGINT AS min_rows,
       max(n_rows)::BIGINT AS max_rows FROM s"""

PLAYER_DAILY_ACTIVITY_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT player_id, log_date, count(DISTINCT match_id)::BIGINT AS n_matches,
       count(*)::BIGINT AS n_rows, sum(nb_kills)::BIGINT AS total_kills,
       count(DISTINCT operator_id)::BIGINT AS n_operators
FROM valid GROUP BY 1, 2"""

MATCH_SUMMARY_SQL = f"""
WITH {VALID_LOG_CTE},
per_player AS (SELECT match_id, player_id, sum(nb_kills) AS k FROM valid GROUP BY 1, 2),
best AS (SELECT match_id, max(k) AS best FROM per_player GROUP BY 1)
SELECT v.match_id, count(*)::BIGINT AS n_rows, count(DISTINCT player_id)::BIGINT AS n_players,
       count(DISTINCT operator_id)::BIGINT AS n_operators, sum(nb_kills)::BIGINT AS total_kills,
       any_value(b.best)::BIGINT AS best_player_kills, min(log_date) AS first_log_date,
       max(log_date) AS last_log_date, count(DISTINCT log_date)::BIGINT AS n_log_dates,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM valid v JOIN best b USING (match_id) GROUP BY v.match_id"""

PLAYER_CAREER_STATS_SQL = f"""
WITH {VALID_LOG_CTE},
per_match AS (SELECT player_id, match_id, count(*) AS n, sum(nb_kills) AS k FROM valid GROUP BY 1, 2),
career AS (SELECT player_id, count(*) AS n_matches, sum(n) AS n_rows, sum(k) AS total_kills,
                  max(k) AS best_match_kills FROM per_match GROUP BY 1),
per_op AS (SELECT player_id, operator_id, count(*) AS n FROM valid GROUP BY 1, 2),
fav AS (SELECT player_id, operator_id AS top_operator_id FROM (
          SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY n DESC, operator_id) AS r
          FROM per_op) WHERE r = 1),
days AS (SELECT player_id, count(DISTINCT log_date) AS active_days FROM valid GROUP BY 1)
SELECT c.player_id, n_matches::BIGINT AS n_matches, n_rows::BIGINT AS n_rows,
       total_kills::BIGINT AS total_kills, best_match_kills::BIGINT AS best_match_kills,
       top_operator_id, active_days::BIGINT AS active_days
FROM career c JOIN fav USING (player_id) JOIN days USING (player_id)"""

OPERATOR_DAILY_USAGE_SQL = f"""
WITH {VALID_LOG_CTE},
days AS (SELECT DISTINCT log_date FROM valid),
grid AS (SELECT log_date, c.operator_id::SMALLINT AS operator_id, operator_name, side
         FROM days, operator_catalogue c),
usage AS (SELECT log_date, operator_id, count(*) AS n_rows, count(DISTINCT match_id) AS n_matches
          FROM valid GROUP BY 1, 2),
filled AS (SELECT g.log_date, g.operator_id, operator_name, side,
                  coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_matches, 0)::BIGINT AS n_matches
           FROM grid g LEFT JOIN usage u USING (log_date, operator_id))
SELECT *, (n_rows / sum(n_rows) OVER (PARTITION BY log_date))::DOUBLE AS share FROM filled"""

OPERATOR_KILL_RATE_BY_DAY_SQL = f"""
WITH {VALID_LOG_CTE},
d AS (SELECT operator_id, log_date, count(*)::BIGINT AS n_rows, avg(nb_kills)::DOUBLE AS mean_kills
      FROM valid GROUP BY 1, 2)
SELECT *, mean_kills - lag(mean_kills) OVER (PARTITION BY operator_id ORDER BY log_date) AS change
FROM d"""

OPERATOR_SIDE_SUMMARY_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT log_date, side, count(*)::BIGINT AS n_rows, sum(nb_kills)::BIGINT AS total_kills,
       (sum(nb_kills) / count(*))::DOUBLE AS mean_kills
FROM valid v JOIN operator_catalogue c ON v.operator_id = c.operator_id GROUP BY 1, 2"""

MATCHES_SPANNING_DAYS_SQL = f"""
WITH {VALID_LOG_CTE},
d AS (SELECT match_id, log_date, count(*)::BIGINT AS n_rows FROM valid GROUP BY 1, 2),
n AS (SELECT *, (count(*) OVER (PARTITION BY match_id))::BIGINT AS n_log_dates FROM d)
SELECT match_id, log_date, n_rows, n_log_dates FROM n WHERE n_log_dates >= 2"""

MATCH_SIZE_OUTLIERS_SQL = f"""
WITH {VALID_LOG_CTE},
s AS (SELECT match_id, count(*)::BIGINT AS n_rows, count(DISTINCT log_date)::BIGINT AS n_log_dates
      FROM valid GROUP BY 1)
SELECT match_id, n_rows, CASE WHEN n_rows < 25 THEN 'short' ELSE 'long' END AS kind, n_log_dates
FROM s WHERE n_rows < 25 OR n_rows > 82"""

PLAYERS_PER_MATCH_HISTOGRAM_SQL = f"""
WITH {VALID_LOG_CTE},
p AS (SELECT match_id, count(DISTINCT player_id)::BIGINT AS n_players FROM valid GROUP BY 1)
SELECT n_players, count(*)::BIGINT AS n_matches FROM p GROUP BY 1"""

LATE_ROWS_REPORT_SQL = f"""
WITH {VALID_LOG_CTE},
d AS (SELECT match_id, log_date, count(*) AS n, max(received_at) AS last_at FROM valid GROUP BY 1, 2),
f AS (SELECT *, min(log_date) OVER (PARTITION BY match_id) AS first_date FROM d),
a AS (SELECT *, max(CASE WHEN log_date = first_date THEN last_at END)
                  OVER (PARTITION BY match_id) AS anchor FROM f)
SELECT log_date, match_id, first_date, n::BIGINT AS n_late,
       ((epoch_us(last_at) - epoch_us(anchor)) / 3.6e9)::DOUBLE AS max_delay_hours
FROM a WHERE log_date > first_date"""

INVALID_ROWS_BY_KIND_SQL = f"""
WITH flags AS (
  SELECT log_date,
    (player_id IS NULL OR match_id IS NULL OR operator_id IS NULL OR nb_kills IS NULL) AS null_field,
    (player_id IS NOT NULL AND NOT regexp_full_match(player_id, '{UUID_V4_RE}')) AS bad_player_id,
    (match_id IS NOT NULL AND NOT regexp_full_match(match_id, '{UUID_V4_RE}')) AS bad_match_id,
    (operator_id IS NOT NULL AND operator_id NOT IN (SELECT operator_id FROM operator_catalogue))
      AS unknown_operator,
    (nb_kills IS NOT NULL AND NOT (nb_kills BETWEEN 0 AND 4)) AS kills_out_of_range
  FROM match_log),
per_day AS (
  SELECT log_date, count(*) AS total_rows,
    count(*) FILTER (WHERE null_field) AS null_field,
    count(*) FILTER (WHERE bad_player_id) AS bad_player_id,
    count(*) FILTER (WHERE bad_match_id) AS bad_match_id,
    count(*) FILTER (WHERE unknown_operator) AS unknown_operator,
    count(*) FILTER (WHERE kills_out_of_range) AS kills_out_of_range
  FROM flags GROUP BY 1),
u AS (UNPIVOT per_day ON null_field, bad_player_id, bad_match_id, unknown_operator,
      kills_out_of_range INTO NAME rule VALUE failing_rows)
SELECT log_date, rule, failing_rows::BIGINT AS failing_rows, total_rows::BIGINT AS total_rows
FROM u WHERE failing_rows > 0"""

DUPLICATE_ROWS_BY_MATCH_SQL = """
WITH d AS (SELECT log_date, match_id, count(*) AS copies FROM match_log
           GROUP BY player_id, match_id, operator_id, nb_kills, log_date, received_at),
g AS (SELECT log_date, match_id, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_distinct
      FROM d GROUP BY 1, 2)
SELECT *, n_rows - n_distinct AS n_extra FROM g WHERE n_rows > n_distinct"""

DAILY_INGEST_QUALITY_SQL = f"""
WITH d AS (SELECT log_date, count(*) AS raw_rows,
                  count(*) FILTER (WHERE {VALID_CONDITION}) AS valid_rows,
                  count(DISTINCT match_id) FILTER (WHERE {VALID_CONDITION}) AS n_matches,
                  count(DISTINCT player_id) FILTER (WHERE {VALID_CONDITION}) AS n_players
           FROM match_log GROUP BY 1),
x AS (SELECT log_date, count(*) AS n_distinct FROM (
        SELECT DISTINCT player_id, match_id, operator_id, nb_kills, log_date, received_at
        FROM match_log) GROUP BY 1)
SELECT log_date, raw_rows::BIGINT AS raw_rows, valid_rows::BIGINT AS valid_rows,
       (raw_rows - valid_rows)::BIGINT AS invalid_rows, (raw_rows - n_distinct)::BIGINT AS extra_copies,
       n_matches::BIGINT AS n_matches, n_players::BIGINT AS n_players
FROM d JOIN x USING (log_date)"""

UNKNOWN_OPERATOR_IDS_SQL = """
SELECT operator_id, count(*)::BIGINT AS n_rows, min(log_date) AS first_log_date,
       max(log_date) AS last_log_date
FROM match_log
WHERE operator_id IS NOT NULL AND operator_id NOT IN (SELECT operator_id FROM operator_catalogue)
GROUP BY 1"""

MATCH_PREFIX_HISTOGRAM_SQL = f"""
WITH {VALID_LOG_CTE}
SELECT substr(match_id, 1, 3) AS match_prefix, count(*)::BIGINT AS n_rows,
       count(DISTINCT match_id)::BIGINT AS n_matches FROM valid GROUP BY 1"""
