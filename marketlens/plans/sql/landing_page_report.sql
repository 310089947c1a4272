-- uses: stg_events, stg_sessions
SELECT landing_page, count(*) AS sessions, count_if(pageviews <= 1) AS bounces, count_if(purchases > 0) AS buying_sessions,
  count_if(pageviews <= 1) / count(*) AS bounce_rate, count_if(purchases > 0) / count(*) AS conversion_rate
FROM stg_sessions
LEFT JOIN (
  SELECT user_pseudo_id AS u, ga_session_id AS s, min_by(page, (event_ts, page)) AS landing_page
  FROM (SELECT *, regexp_extract(page_location, '^([^?#]*)', 1) AS page FROM stg_events WHERE page_location IS NOT NULL)
  GROUP BY ALL
) ON user_pseudo_id IS NOT DISTINCT FROM u AND ga_session_id = s
GROUP BY landing_page
