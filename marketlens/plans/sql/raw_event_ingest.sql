SELECT status, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN NOT (length(event_date) = 8 AND try_strptime(event_date, '%Y%m%d') IS NOT NULL) OR event_date IS NULL THEN 'bad_date'
              WHEN user_pseudo_id IS NULL THEN 'no_user' ELSE 'ok' END AS status
  FROM web_events
) GROUP BY status
