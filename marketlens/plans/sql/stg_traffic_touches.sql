-- Events whose parameter bag carries a source, medium or campaign key.
SELECT
  CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END AS event_date,
  make_timestamp(event_timestamp) AS event_ts,
  user_pseudo_id,
  list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  event_name,
  list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
  list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
  list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign
FROM web_events
WHERE len(list_filter(event_params, lambda p: p.key IN ('source', 'medium', 'campaign'))) > 0
