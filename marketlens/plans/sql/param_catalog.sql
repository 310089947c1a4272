SELECT event_name, p.key AS key, min(p.value.string_value) AS example_string,
  min(p.value.int_value) AS example_int, min(p.value.double_value) AS example_double
FROM (SELECT event_name, unnest(event_params) AS p FROM web_events)
GROUP BY event_name, p.key
ORDER BY event_name NULLS FIRST, key NULLS FIRST
