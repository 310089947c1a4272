-- One typed row per raw event (DuckDB dialect).
SELECT
  CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS event_date,
  make_timestamp(event_timestamp) AS event_ts,
  event_name,
  user_pseudo_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_number')[1].value.int_value AS ga_session_number,
  list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
  list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
  list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
  list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
  list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engagement_time_msec,
  list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS transaction_id,
  list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS event_value,
  device.category AS device_category,
  device.operating_system AS operating_system,
  geo.country AS country,
  geo.region AS region,
  geo.city AS city,
  platform
FROM web_events
