SELECT 'web_events' AS table_name, event_date, CAST(sum(c) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(sum(c) - count(*) AS BIGINT) AS repeated
FROM (SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, device, geo, platform, items,
             count(*) AS c FROM web_events GROUP BY ALL)
GROUP BY event_date
UNION ALL
SELECT 'intraday_events' AS table_name, event_date, CAST(sum(c) AS BIGINT), CAST(count(*) AS BIGINT),
  CAST(sum(c) - count(*) AS BIGINT)
FROM (SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, device, geo, platform, items,
             count(*) AS c FROM intraday_events GROUP BY ALL)
GROUP BY event_date
