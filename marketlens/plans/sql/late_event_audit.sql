SELECT CAST(CASE WHEN regexp_full_match(event_date, '[0-9]{8}')
    THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) - CAST(make_timestamp(event_timestamp) AS DATE) END AS INTEGER) AS lag_days,
  CAST(count(*) AS BIGINT) AS rows
FROM web_events GROUP BY 1
