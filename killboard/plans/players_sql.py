"""Reference SQL (DuckDB dialect) for the jobs of :mod:`killboard.plans.players`."""

from killboard.plans.log_reports_sql import UUID_V4_RE, VALID_LOG_CTE

PLAYER_SESSIONS_SQL = f"""
WITH {VALID_LOG_CTE},
marked AS (SELECT *, coalesce(received_at - lag(received_at) OVER w > INTERVAL 30 MINUTE, true) AS new
           FROM valid WINDOW w AS (PARTITION BY player_id ORDER BY received_at)),
numbered AS (SELECT *, sum(new::INT) OVER (PARTITION BY player_id ORDER BY received_at
                                           ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT player_id, min(received_at) AS started_at, max(received_at) AS ended_at,
       count(*) AS n_rows, count(DISTINCT match_id) AS n_matches, sum(nb_kills)::BIGINT AS total_kills
FROM numbered GROUP BY player_id, s"""

ROLLING_PLAYER_LADDER_SQL = f"""
WITH {VALID_LOG_CTE},
dates AS (SELECT log_date, row_number() OVER (ORDER BY log_date) AS i
          FROM (SELECT DISTINCT log_date FROM match_log)),
totals AS (SELECT d.i, d.log_date AS as_of, player_id, sum(nb_kills)::BIGINT AS total_kills,
                  count(DISTINCT match_id) AS n_matches
           FROM valid v JOIN dates e USING (log_date) JOIN dates d ON e.i BETWEEN d.i - 6 AND d.i
           GROUP BY 1, 2, 3),
ladder AS (SELECT *, rank() OVER (PARTITION BY i ORDER BY total_kills DESC) AS rank FROM totals)
SELECT l.as_of, l.player_id, l.rank, l.total_kills, l.n_matches, b.rank - l.rank AS change
FROM ladder l LEFT JOIN ladder b ON b.player_id = l.player_id AND b.i = l.i - 1"""

CO_PLAYERS_SQL = f"""
WITH {VALID_LOG_CTE},
p AS (SELECT DISTINCT match_id, player_id FROM valid),
n AS (SELECT player_id, count(*) AS n FROM p GROUP BY 1),
pairs AS (SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS shared_matches
          FROM p a JOIN p b ON a.match_id = b.match_id AND a.player_id < b.player_id GROUP BY 1, 2)
SELECT player_a, player_b, shared_matches,
       shared_matches / (x.n + y.n - shared_matches)::DOUBLE AS overlap
FROM pairs JOIN n x ON x.player_id = player_a JOIN n y ON y.player_id = player_b"""

PLAYER_GROUPS_SQL = f"""
WITH RECURSIVE pairs AS ({CO_PLAYERS_SQL}),
regular AS (SELECT * FROM pairs WHERE shared_matches >= 5 AND overlap >= 0.75),
links AS (SELECT player_a AS a, player_b AS b FROM regular
          UNION ALL SELECT player_b, player_a FROM regular),
reach AS (SELECT a, a AS b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT r.a AS player_id, min(r.b) AS group_id, count(*) AS group_size, any_value(n) AS n_links
FROM reach r JOIN (SELECT a, count(*) AS n FROM links GROUP BY a) l ON l.a = r.a GROUP BY r.a"""

PLAYER_RETENTION_SQL = f"""
WITH {VALID_LOG_CTE},
active AS (SELECT DISTINCT player_id, log_date FROM valid),
cohorts AS (SELECT player_id, min(log_date) AS cohort_date FROM active GROUP BY 1),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM cohorts GROUP BY 1),
counts AS (SELECT cohort_date, log_date, count(*) AS n FROM active JOIN cohorts USING (player_id)
           GROUP BY 1, 2)
SELECT s.cohort_date, d.log_date, cohort_size, coalesce(n, 0) AS n_active,
       coalesce(n, 0) / cohort_size::DOUBLE AS retention
FROM sizes s JOIN (SELECT DISTINCT log_date FROM valid) d ON d.log_date >= s.cohort_date
LEFT JOIN counts c ON c.cohort_date = s.cohort_date AND c.log_date = d.log_date"""

PEAK_CONCURRENT_PLAYERS_SQL = f"""
WITH sessions AS ({PLAYER_SESSIONS_SQL}),
hours AS (SELECT *, unnest(generate_series(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS h
          FROM sessions),
played AS (SELECT h, sum(epoch_us(least(ended_at, h + INTERVAL 1 HOUR)) - epoch_us(greatest(started_at, h)))
                     / 3.6e9::DOUBLE AS player_hours FROM hours GROUP BY h),
instants AS (SELECT started_at AS t FROM sessions UNION SELECT h FROM hours),
online AS (SELECT t, count(*) AS n FROM instants JOIN sessions ON started_at <= t AND ended_at >= t
           GROUP BY t)
SELECT h AS hour_start, max(n) AS peak_players, any_value(player_hours) AS player_hours
FROM played JOIN online ON date_trunc('hour', t) = h GROUP BY h"""

PLAYER_FORM_CHANGES_SQL = f"""
WITH {VALID_LOG_CTE},
instants AS (SELECT player_id, received_at, count(*) AS n, sum(nb_kills) AS k FROM valid GROUP BY 1, 2),
splits AS (SELECT player_id, received_at,
                  (sum(n) OVER w - n)::DOUBLE AS b, (sum(k) OVER w - k)::DOUBLE AS kb,
                  (sum(n) OVER p - sum(n) OVER w + n)::DOUBLE AS a,
                  (sum(k) OVER p - sum(k) OVER w + k)::DOUBLE AS ka
           FROM instants WINDOW p AS (PARTITION BY player_id),
                                w AS (PARTITION BY player_id ORDER BY received_at)),
scored AS (SELECT *, (ka * b - kb * a) * (ka * b - kb * a) / ((a + b) * b * a) AS strength
           FROM splits WHERE b > 0)
SELECT player_id, received_at AS changed_at, b::BIGINT AS n_before, a::BIGINT AS n_after,
       kb / b AS mean_before, ka / a AS mean_after, strength
FROM scored QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY strength DESC, received_at) = 1"""

_FULL_WIDTH = "".join(chr(c + 0xFEE0) for c in range(0x21, 0x7F))
_ASCII = "".join(map(chr, range(0x21, 0x7F))).replace("'", "''")

PROPOSE_ID_REPAIRS_SQL = f"""
WITH ids AS (
  SELECT id_column, id, count(*) AS n_rows FROM (
    SELECT 'player_id' AS id_column, player_id AS id FROM match_log
    UNION ALL SELECT 'match_id', match_id FROM match_log)
  WHERE id IS NOT NULL GROUP BY 1, 2),
known AS (SELECT * FROM ids WHERE regexp_full_match(id, '{UUID_V4_RE}')),
damaged AS (
  SELECT *, translate(trim(translate(id, '{_FULL_WIDTH}', '{_ASCII}'), ' ' || chr(9)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS cleaned
  FROM ids WHERE NOT regexp_full_match(id, '{UUID_V4_RE}')),
fits AS (SELECT d.id_column, d.id AS damaged_id, k.id AS repaired_id, d.n_rows
         FROM damaged d JOIN known k ON k.id_column = d.id_column AND length(cleaned) = 36
         WHERE levenshtein(cleaned, k.id) <= 1)
SELECT id_column, damaged_id, min(repaired_id) AS repaired_id, n_rows
FROM fits GROUP BY 1, 2, n_rows HAVING count(*) = 1"""
