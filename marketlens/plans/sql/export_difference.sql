WITH both_days AS (SELECT event_date FROM web_events INTERSECT SELECT event_date FROM intraday_events),
copies AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, device, geo, platform, items, 1 AS daily FROM web_events
  UNION ALL
  SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, device, geo, platform, items, 0 AS daily FROM intraday_events
), counted AS (
  SELECT event_date, event_timestamp, event_name, user_pseudo_id, event_params, device, geo, platform, items,
    count_if(daily = 1) AS daily_rows, count_if(daily = 0) AS intraday_rows
  FROM copies WHERE event_date IN (FROM both_days) GROUP BY ALL
)
SELECT event_date, event_timestamp, event_name, user_pseudo_id, daily_rows, intraday_rows FROM counted WHERE daily_rows <> intraday_rows
