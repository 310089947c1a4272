-- Daily rows plus intraday rows whose date text never occurs in the daily export.
SELECT event_date, origin, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT event_date, 'daily' AS origin FROM web_events
  UNION ALL
  SELECT event_date, 'intraday' AS origin FROM intraday_events
  WHERE event_date NOT IN (SELECT DISTINCT event_date FROM web_events WHERE event_date IS NOT NULL)
) GROUP BY event_date, origin
