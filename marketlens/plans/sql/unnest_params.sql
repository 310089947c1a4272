SELECT event_date, event_timestamp, event_name, user_pseudo_id, p.key AS key,
  p.value.string_value AS string_value, p.value.int_value AS int_value, p.value.double_value AS double_value
FROM (SELECT event_date, event_timestamp, event_name, user_pseudo_id, unnest(event_params) AS p FROM web_events)
