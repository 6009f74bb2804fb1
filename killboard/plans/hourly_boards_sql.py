"""Reference SQL (DuckDB dialect) for the job of :mod:`killboard.plans.hourly_boards`."""

from killboard.plans.log_reports_sql import VALID_LOG_CTE

INCREMENTAL_DAILY_BOARDS_SQL = f"""
WITH {VALID_LOG_CTE},
v AS (SELECT *, date_trunc('hour', received_at) AS hour FROM valid),
h AS (SELECT DISTINCT log_date, hour AS as_of FROM v),
ops AS (SELECT v.log_date, as_of, operator_id, match_id, avg(nb_kills)::DOUBLE AS nb_kills
        FROM v JOIN h ON h.log_date = v.log_date AND hour <= as_of GROUP BY 1, 2, 3, 4),
players AS (SELECT v.log_date, as_of, match_id, player_id, sum(nb_kills) AS k
            FROM v JOIN h ON h.log_date = v.log_date AND hour <= as_of GROUP BY 1, 2, 3, 4),
matches AS (SELECT log_date, as_of, match_id, max(k)::DOUBLE AS nb_kills FROM players GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT log_date, as_of, 'operator' AS board, operator_id,
         (row_number() OVER (PARTITION BY log_date, as_of, operator_id
                             ORDER BY nb_kills DESC, match_id))::INT AS rank, match_id, nb_kills
  FROM ops) WHERE rank <= 100
UNION ALL
SELECT * FROM (
  SELECT log_date, as_of, 'match', NULL::SMALLINT,
         (row_number() OVER (PARTITION BY log_date, as_of ORDER BY nb_kills DESC, match_id))::INT AS rank,
         match_id, nb_kills
  FROM matches) WHERE rank <= 10"""
