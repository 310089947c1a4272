-- uses: stg_sessions
SELECT CAST(session_start_ts AS DATE) AS event_date,
  session_source AS source, session_medium AS medium, session_campaign AS campaign,
  CAST(count(*) AS BIGINT) AS sessions
FROM stg_sessions
GROUP BY ALL
