-- uses: stg_sessions
SELECT
  concat_ws(',',
    CASE WHEN grouping(session_date) = 0 THEN 'session_date' END, CASE WHEN grouping(device_category) = 0 THEN 'device_category' END,
    CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(channel) = 0 THEN 'channel' END) AS split_by,
  session_date, device_category, country, channel,
  count(*) AS sessions, count(DISTINCT user_pseudo_id) AS users, CAST(sum(pageviews) AS BIGINT) AS pageviews, CAST(sum(purchases) AS BIGINT) AS purchases
FROM (
  SELECT *, CAST(session_start_ts AS DATE) AS session_date, coalesce(session_source, '(none)') || ' / ' || coalesce(session_medium, '(none)') AS channel
  FROM stg_sessions
)
GROUP BY CUBE (session_date, device_category, country, channel)
