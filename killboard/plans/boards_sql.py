"""Reference SQL (DuckDB dialect) for the board jobs of :mod:`killboard.plans.boards`.

The store jobs start from the history tables, so their SQL states the
final store directly: history's current versions with the recomputed
dates swapped in.  Ties break by ``match_id`` then ``board_date``, as in
the jobs.
"""

from killboard.plans.ingest_sql import SCAN_MATCH_LOG_SQL
from killboard.plans.log_reports_sql import VALID_CONDITION, VALID_LOG_CTE

CURRENT_OPERATOR_BOARDS_SQL = """
SELECT board_date, operator_id, match_id, nb_kills, stored_at
FROM (SELECT *, max(stored_at) OVER (PARTITION BY board_date) AS latest
      FROM operator_board_history) WHERE stored_at = latest"""

CURRENT_MATCH_BOARDS_SQL = """
SELECT board_date, match_id, nb_kills, stored_at
FROM (SELECT *, max(stored_at) OVER (PARTITION BY board_date) AS latest
      FROM match_board_history) WHERE stored_at = latest"""

EXPORT_DAILY_BOARDS_CSV_SQL = f"""
SELECT board_date, operator_id, match_id, nb_kills FROM ({CURRENT_OPERATOR_BOARDS_SQL})"""

_DAILY_OPERATOR_CTES = f"""
{VALID_LOG_CTE},
op_scores AS (SELECT log_date, match_id, operator_id, avg(nb_kills)::DOUBLE AS nb_kills
              FROM valid GROUP BY 1, 2, 3),
op_daily AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, operator_id
                                 ORDER BY nb_kills DESC, match_id) AS r FROM op_scores)
  WHERE r <= 100)"""

_DAILY_MATCH_CTES = """
m_totals AS (SELECT log_date, match_id, player_id, sum(nb_kills) AS k FROM valid GROUP BY 1, 2, 3),
m_best AS (SELECT log_date, match_id, max(k)::BIGINT AS nb_kills FROM m_totals GROUP BY 1, 2),
m_daily AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date ORDER BY nb_kills DESC, match_id) AS r
    FROM m_best) WHERE r <= 10)"""

DAILY_OPERATOR_TOP_100_SQL = f"""
WITH {_DAILY_OPERATOR_CTES}
SELECT log_date, operator_id, r::INT AS rank, match_id, nb_kills FROM op_daily"""

DAILY_MATCH_TOP_10_SQL = f"""
WITH {VALID_LOG_CTE}, {_DAILY_MATCH_CTES}
SELECT log_date, r::INT AS rank, match_id, nb_kills FROM m_daily"""


def _rolling_operator(current: str, dates: str) -> str:
    return f"""
SELECT operator_id, r::INT AS rank, match_id, nb_kills, board_date FROM (
  SELECT *, row_number() OVER (PARTITION BY operator_id
                               ORDER BY nb_kills DESC, match_id, board_date) AS r
  FROM ({current}) WHERE board_date IN ({dates})) WHERE r <= 100"""


def _rolling_match(current: str, dates: str) -> str:
    return f"""
SELECT r::INT AS rank, match_id, nb_kills, board_date FROM (
  SELECT *, row_number() OVER (ORDER BY nb_kills DESC, match_id, board_date) AS r
  FROM ({current}) WHERE board_date IN ({dates})) WHERE r <= 10"""


def _latest_dates(current: str, as_of: str) -> str:
    return (f"SELECT board_date FROM (SELECT DISTINCT board_date FROM ({current}) "
            f"WHERE board_date <= DATE '{as_of}' ORDER BY board_date DESC LIMIT 7)")


def _calendar_dates(current: str, as_of: str) -> str:
    return (f"SELECT DISTINCT board_date FROM ({current}) WHERE board_date BETWEEN "
            f"DATE '{as_of}' - INTERVAL 6 DAY AND DATE '{as_of}'")


ROLLING_OPERATOR_TOP_100_SQL = _rolling_operator(
    CURRENT_OPERATOR_BOARDS_SQL, _latest_dates(CURRENT_OPERATOR_BOARDS_SQL, "2024-10-27"))

ROLLING_MATCH_TOP_10_SQL = _rolling_match(
    CURRENT_MATCH_BOARDS_SQL, _latest_dates(CURRENT_MATCH_BOARDS_SQL, "2024-10-27"))

ROLLING_OPERATOR_TOP_100_CALENDAR_SQL = _rolling_operator(
    CURRENT_OPERATOR_BOARDS_SQL, _calendar_dates(CURRENT_OPERATOR_BOARDS_SQL, "2024-10-20"))

ROLLING_MATCH_TOP_10_CALENDAR_SQL = _rolling_match(
    CURRENT_MATCH_BOARDS_SQL, _calendar_dates(CURRENT_MATCH_BOARDS_SQL, "2024-10-20"))

ROLLING_HISTORY_REPLAY_SQL = f"""
WITH cur AS ({CURRENT_OPERATOR_BOARDS_SQL}),
d AS (SELECT board_date, row_number() OVER (ORDER BY board_date) AS i
      FROM (SELECT DISTINCT board_date FROM cur)),
pairs AS (SELECT a.board_date AS as_of, b.board_date FROM d a JOIN d b
          ON b.i BETWEEN a.i - 6 AND a.i),
entries AS (SELECT p.as_of, c.* FROM cur c JOIN pairs p USING (board_date)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of, operator_id
                                        ORDER BY nb_kills DESC, match_id, board_date) AS r
           FROM entries)
SELECT as_of, operator_id, r::INT AS rank, match_id, nb_kills, board_date FROM ranked
WHERE r <= 100"""

BOARD_RECONCILIATION_SQL = f"""
WITH {VALID_LOG_CTE},
cur AS ({CURRENT_OPERATOR_BOARDS_SQL}),
stored AS (SELECT * FROM cur WHERE board_date IN (SELECT log_date FROM match_log)),
means AS (SELECT log_date, match_id, operator_id, avg(nb_kills)::DOUBLE AS recomputed_kills
          FROM valid GROUP BY 1, 2, 3)
SELECT s.board_date AS log_date, s.operator_id, s.match_id,
       CASE WHEN recomputed_kills IS NULL THEN 'absent'
            WHEN abs(recomputed_kills - s.nb_kills) <= 1e-9 THEN 'same' ELSE 'differs' END AS status,
       s.nb_kills AS stored_kills, recomputed_kills
FROM stored s LEFT JOIN means m
  ON m.log_date = s.board_date AND m.match_id = s.match_id AND m.operator_id = s.operator_id"""


def _store_entries(op_store: str, match_store: str) -> str:
    """Both stores ranked per date, in the store jobs' output shape."""
    return f"""
SELECT 'operator' AS board, board_date, operator_id,
       (row_number() OVER (PARTITION BY board_date, operator_id
                           ORDER BY nb_kills DESC, match_id))::INT AS rank,
       match_id, nb_kills::DOUBLE AS nb_kills FROM ({op_store})
UNION ALL
SELECT 'match', board_date, NULL::SMALLINT,
       (row_number() OVER (PARTITION BY board_date ORDER BY nb_kills DESC, match_id))::INT,
       match_id, nb_kills::DOUBLE FROM ({match_store})"""


_NEW_OPS = "SELECT log_date AS board_date, operator_id, match_id, nb_kills FROM op_daily"
_NEW_MATCHES = "SELECT log_date AS board_date, match_id, nb_kills FROM m_daily"
_CUR_OPS = f"SELECT board_date, operator_id, match_id, nb_kills FROM ({CURRENT_OPERATOR_BOARDS_SQL})"
_CUR_MATCHES = f"SELECT board_date, match_id, nb_kills FROM ({CURRENT_MATCH_BOARDS_SQL})"

RESUME_DAILY_PROCESSING_SQL = f"""
WITH {_DAILY_OPERATOR_CTES}, {_DAILY_MATCH_CTES},
missing AS (SELECT DISTINCT log_date FROM match_log
            WHERE log_date NOT IN (SELECT board_date FROM ({_CUR_OPS})))
{_store_entries(
    f"{_CUR_OPS} UNION ALL {_NEW_OPS} WHERE log_date IN (SELECT log_date FROM missing)",
    f"SELECT * FROM ({_CUR_MATCHES}) WHERE board_date NOT IN (SELECT log_date FROM missing) "
    f"UNION ALL {_NEW_MATCHES} WHERE log_date IN (SELECT log_date FROM missing)")}"""

RERUN_DAYS_REPLACE_BOARDS_SQL = f"""
WITH {_DAILY_OPERATOR_CTES}, {_DAILY_MATCH_CTES},
chosen AS (SELECT DISTINCT log_date FROM match_log)
{_store_entries(
    f"SELECT * FROM ({_CUR_OPS}) WHERE board_date NOT IN (SELECT log_date FROM chosen) "
    f"UNION ALL {_NEW_OPS}",
    f"SELECT * FROM ({_CUR_MATCHES}) WHERE board_date NOT IN (SELECT log_date FROM chosen) "
    f"UNION ALL {_NEW_MATCHES}")}"""

_DAY = "2024-10-27"
PROCESS_DAILY_LOG_SQL = f"""
WITH valid AS (SELECT * FROM match_log WHERE log_date = DATE '{_DAY}' AND {VALID_CONDITION}),
op_scores AS (SELECT log_date, match_id, operator_id, avg(nb_kills)::DOUBLE AS nb_kills
              FROM valid GROUP BY 1, 2, 3),
op_daily AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, operator_id
                                 ORDER BY nb_kills DESC, match_id) AS r FROM op_scores)
  WHERE r <= 100),
{_DAILY_MATCH_CTES},
ops AS (SELECT * FROM ({_CUR_OPS}) WHERE board_date <> DATE '{_DAY}' UNION ALL {_NEW_OPS}),
matches AS (SELECT * FROM ({_CUR_MATCHES}) WHERE board_date <> DATE '{_DAY}'
            UNION ALL {_NEW_MATCHES}),
op_roll AS ({_rolling_operator("SELECT * FROM ops", _latest_dates("SELECT * FROM ops", _DAY))}),
m_roll AS ({_rolling_match("SELECT * FROM matches", _latest_dates("SELECT * FROM matches", _DAY))})
SELECT 'operator' AS board, operator_id, rank, match_id, nb_kills::DOUBLE AS nb_kills, board_date
FROM op_roll
UNION ALL
SELECT 'match', NULL::SMALLINT, rank, match_id, nb_kills::DOUBLE, board_date FROM m_roll"""



def _recent(current: str) -> str:
    """The seven latest stored dates until each processed one, empty boards counted."""
    return f"""
  SELECT * FROM (
    SELECT day AS as_of, board_date,
           row_number() OVER (PARTITION BY day ORDER BY board_date DESC) AS i
    FROM days, (SELECT board_date FROM ({current}) UNION SELECT day FROM days)
    WHERE board_date <= day) WHERE i <= 7"""


PROCESS_RAW_LOG_FILES_SQL = f"""
WITH valid AS ({SCAN_MATCH_LOG_SQL}),
days AS (SELECT DISTINCT strptime(regexp_extract(file_name, '(\\d{{8}})\\D*$', 1), '%Y%m%d')::DATE
                AS day FROM log_lines),
op_scores AS (SELECT log_date, match_id, operator_id, avg(nb_kills)::DOUBLE AS nb_kills
              FROM valid GROUP BY 1, 2, 3),
op_daily AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, operator_id
                                 ORDER BY nb_kills DESC, match_id) AS r FROM op_scores)
  WHERE r <= 100),
{_DAILY_MATCH_CTES},
ops AS (SELECT * FROM ({_CUR_OPS}) WHERE board_date NOT IN (SELECT day FROM days)
        UNION ALL {_NEW_OPS}),
matches AS (SELECT * FROM ({_CUR_MATCHES}) WHERE board_date NOT IN (SELECT day FROM days)
            UNION ALL {_NEW_MATCHES}),
op_recent AS ({_recent(_CUR_OPS)}), m_recent AS ({_recent(_CUR_MATCHES)}),
op_ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of, operator_id
                                           ORDER BY nb_kills DESC, match_id, board_date) AS r
              FROM ops JOIN op_recent USING (board_date)),
m_ranked AS (SELECT *, row_number() OVER (PARTITION BY as_of
                                          ORDER BY nb_kills DESC, match_id, board_date) AS r
             FROM matches JOIN m_recent USING (board_date))
SELECT as_of, 'operator' AS board, operator_id, r::INT AS rank, match_id,
       nb_kills::DOUBLE AS nb_kills, board_date FROM op_ranked WHERE r <= 100
UNION ALL
SELECT as_of, 'match', NULL::SMALLINT, r::INT, match_id, nb_kills::DOUBLE, board_date
FROM m_ranked WHERE r <= 10"""

LAST_SEVEN_DAYS_SQL = """
SELECT DISTINCT board_date FROM operator_board_history WHERE board_date <= DATE '2024-10-27'
ORDER BY board_date DESC LIMIT 7"""

MERGE_OPERATOR_TOP_100_SQL = _rolling_operator(
    CURRENT_OPERATOR_BOARDS_SQL, f"SELECT board_date FROM ({CURRENT_OPERATOR_BOARDS_SQL})")

MERGE_MATCH_TOP_10_SQL = _rolling_match(
    CURRENT_MATCH_BOARDS_SQL, f"SELECT board_date FROM ({CURRENT_MATCH_BOARDS_SQL})")

MATCH_REPORT_SQL = f"""
SELECT rank, match_id || ':' || nb_kills::VARCHAR AS line FROM ({ROLLING_MATCH_TOP_10_SQL})"""

OPERATOR_REPORT_SQL = f"""
SELECT operator_id, operator_id::VARCHAR || '|' ||
       string_agg(match_id || ':' || CASE WHEN nb_kills = floor(nb_kills)
                                     THEN printf('%.1f', nb_kills) ELSE nb_kills::VARCHAR END,
                  ',' ORDER BY rank) AS line
FROM ({ROLLING_OPERATOR_TOP_100_SQL}) GROUP BY operator_id"""

WRITE_DAILY_RESULTS_SQL = f"""
SELECT 'operator' AS board, board_date, operator_id, match_id, nb_kills::DOUBLE AS nb_kills
FROM ({CURRENT_OPERATOR_BOARDS_SQL})
UNION ALL
SELECT 'match', board_date, NULL::SMALLINT, match_id, nb_kills::DOUBLE FROM ({CURRENT_MATCH_BOARDS_SQL})"""



def _version_diff(table: str, keys: list[str]) -> str:
    on = " AND ".join(f"n.{k} = o.{k}" for k in keys)
    cols = ", ".join(f"coalesce(n.{k}, o.{k}) AS {k}" for k in keys)
    key_list = ", ".join(keys[1:])
    return f"""(
WITH v AS (SELECT board_date, stored_at,
                  row_number() OVER (PARTITION BY board_date ORDER BY stored_at DESC) AS v
           FROM (SELECT DISTINCT board_date, stored_at FROM {table})),
new AS (SELECT h.board_date, {key_list}, nb_kills::DOUBLE AS new_kills
        FROM {table} h JOIN v USING (board_date, stored_at)
        WHERE v.v = 1 AND board_date IN (SELECT board_date FROM v WHERE v = 2)),
old AS (SELECT h.board_date, {key_list}, nb_kills::DOUBLE AS old_kills
        FROM {table} h JOIN v USING (board_date, stored_at) WHERE v.v = 2),
j AS (SELECT {cols}, old_kills, new_kills FROM new n FULL OUTER JOIN old o ON {on})
SELECT *, CASE WHEN old_kills IS NULL THEN 'added' WHEN new_kills IS NULL THEN 'dropped'
               ELSE 'rescored' END AS change
FROM j WHERE old_kills IS NULL OR new_kills IS NULL OR abs(new_kills - old_kills) > 1e-9)"""


BOARD_VERSION_DIFF_SQL = f"""
SELECT 'operator' AS board, board_date, operator_id, match_id, change, old_kills, new_kills
FROM {_version_diff("operator_board_history", ["board_date", "operator_id", "match_id"])}
UNION ALL
SELECT 'match', board_date, NULL::SMALLINT, match_id, change, old_kills, new_kills
FROM {_version_diff("match_board_history", ["board_date", "match_id"])}"""
