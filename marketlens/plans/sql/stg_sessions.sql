-- uses: stg_events
-- Sessions keyed by user and non-NULL session id; labels, device and country
-- from the earliest event carrying a value.
SELECT
  user_pseudo_id,
  ga_session_id,
  min(event_ts) AS session_start_ts,
  max(event_ts) AS session_end_ts,
  CAST(count(*) AS BIGINT) AS events_in_session,
  CAST(count_if(event_name = 'page_view') AS BIGINT) AS pageviews,
  CAST(count_if(event_name = 'purchase') AS BIGINT) AS purchases,
  arg_min(source, event_ts) FILTER (WHERE source IS NOT NULL) AS session_source,
  arg_min(medium, event_ts) FILTER (WHERE medium IS NOT NULL) AS session_medium,
  arg_min(campaign, event_ts) FILTER (WHERE campaign IS NOT NULL) AS session_campaign,
  arg_min(device_category, event_ts) FILTER (WHERE device_category IS NOT NULL) AS device_category,
  arg_min(country, event_ts) FILTER (WHERE country IS NOT NULL) AS country,
  CAST((epoch_us(max(event_ts)) - epoch_us(min(event_ts))) // 1000000 AS BIGINT) AS session_duration_sec
FROM stg_events
WHERE ga_session_id IS NOT NULL
GROUP BY user_pseudo_id, ga_session_id
