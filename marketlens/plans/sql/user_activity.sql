-- uses: stg_sessions
SELECT user_pseudo_id, min(CAST(session_start_ts AS DATE)) AS first_seen_date,
  max(CAST(session_end_ts AS DATE)) AS last_seen_date, CAST(count(*) AS BIGINT) AS sessions_count
FROM stg_sessions GROUP BY user_pseudo_id
