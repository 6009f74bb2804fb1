"""Reference SQL (DuckDB dialect) for the ingest jobs of :mod:`killboard.plans.ingest`."""

from killboard.plans.log_reports_sql import UUID_V4_RE, VALID_CONDITION

_PARSED_LINES = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, chr(13) || '$', '') AS t FROM log_lines),
f AS (
  SELECT file_name, line_no, t = '' AS blank,
    CASE WHEN t = '' OR regexp_matches(regexp_replace(t, '(^|,)("[^"]*")+', '\1', 'g'), '(^|,)"')
      THEN 0 ELSE len(string_split(regexp_replace(t, '(^|,)("[^"]*")+', '\1', 'g'), ',')) END
      AS n_fields,
    list_transform(string_split(t, ','), lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\1'), ''))
      AS fs,
    strptime(regexp_extract(file_name, '(\d{8})\D*$', 1), '%Y%m%d')::DATE AS log_date
  FROM l),
parsed AS (
  SELECT file_name, line_no, blank, n_fields, log_date,
    CASE WHEN n_fields >= 4 THEN fs[1] END AS player_id,
    CASE WHEN n_fields >= 4 THEN fs[2] END AS match_id,
    CASE WHEN n_fields >= 4 AND regexp_full_match(fs[3], '[+-]?[0-9]+')
         THEN TRY_CAST(fs[3] AS BIGINT) END AS operator_id,
    CASE WHEN n_fields >= 4 AND regexp_full_match(fs[4], '[+-]?[0-9]+')
         THEN TRY_CAST(fs[4] AS BIGINT) END AS nb_kills
  FROM f)"""

SCAN_MATCH_LOG_SQL = f"""{_PARSED_LINES}
SELECT log_date, player_id, match_id, operator_id::SMALLINT AS operator_id,
       nb_kills::SMALLINT AS nb_kills
FROM parsed WHERE NOT blank AND n_fields >= 4 AND {VALID_CONDITION}"""

_REASON = f"""
  CASE
    WHEN player_id IS NULL OR match_id IS NULL OR operator_id IS NULL OR nb_kills IS NULL
      THEN 'null_field'
    WHEN NOT regexp_full_match(player_id, '{UUID_V4_RE}') THEN 'bad_player_id'
    WHEN NOT regexp_full_match(match_id, '{UUID_V4_RE}') THEN 'bad_match_id'
    WHEN operator_id NOT IN (SELECT operator_id FROM operator_catalogue) THEN 'unknown_operator'
    WHEN NOT (nb_kills BETWEEN 0 AND 4) THEN 'kills_out_of_range'
  END"""

RAW_LINE_REJECTS_SQL = f"""{_PARSED_LINES}
SELECT file_name, line_no, reason FROM (
  SELECT file_name, line_no,
    CASE WHEN blank THEN 'blank' WHEN n_fields < 4 THEN 'too_few_fields' ELSE {_REASON} END
      AS reason
  FROM parsed) WHERE reason IS NOT NULL"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT * FROM (SELECT *, {_REASON} AS reason FROM match_log) WHERE reason IS NOT NULL"""

EXPORT_MATCH_LOG_CSV_SQL = """
SELECT log_date, player_id, match_id, operator_id, nb_kills FROM match_log"""

SHARD_LOG_BY_MATCH_PREFIX_SQL = f"""
SELECT substr(match_id, 1, 3) AS match_prefix, player_id, match_id, operator_id, nb_kills, log_date
FROM match_log WHERE {VALID_CONDITION}"""
