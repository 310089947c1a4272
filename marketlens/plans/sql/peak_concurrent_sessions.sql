-- uses: stg_sessions
-- Counts the open sessions at every start of a session and at every midnight.
FROM (
WITH moments AS (
  SELECT DISTINCT session_start_ts AS ts FROM stg_sessions
  UNION
  SELECT unnest(generate_series(date_trunc('day', min(session_start_ts)), max(session_end_ts), INTERVAL 1 DAY)) FROM stg_sessions
), open_then AS (
  SELECT ts, count(*) AS n FROM moments JOIN stg_sessions ON ts BETWEEN session_start_ts AND session_end_ts GROUP BY ts
)
SELECT CAST(ts AS DATE) AS session_date, max(n) AS peak_sessions, arg_min(ts, (-n, ts)) AS peak_ts FROM open_then GROUP BY CAST(ts AS DATE)
)
