-- uses: stg_events, stg_sessions
-- Missing session labels from the campaign tag of the earliest address that has one.
FROM (
WITH tags AS (
  SELECT user_pseudo_id, ga_session_id, event_ts,
    regexp_extract(page_location, '[?&]utm_source=([^&#]*)', 1) AS source,
    regexp_extract(page_location, '[?&]utm_medium=([^&#]*)', 1) AS medium,
    regexp_extract(page_location, '[?&]utm_campaign=([^&#]*)', 1) AS campaign
  FROM stg_events
), first_tags AS (
  SELECT user_pseudo_id, ga_session_id,
    url_decode(replace(arg_min(source, event_ts) FILTER (WHERE source <> ''), '+', ' ')) AS source,
    url_decode(replace(arg_min(medium, event_ts) FILTER (WHERE medium <> ''), '+', ' ')) AS medium,
    url_decode(replace(arg_min(campaign, event_ts) FILTER (WHERE campaign <> ''), '+', ' ')) AS campaign
  FROM tags
  GROUP BY ALL
)
SELECT s.user_pseudo_id, s.ga_session_id,
  coalesce(session_source, source) AS source, coalesce(session_medium, medium) AS medium, coalesce(session_campaign, campaign) AS campaign,
  CAST(session_source IS NULL AND source IS NOT NULL AS INT) + CAST(session_medium IS NULL AND medium IS NOT NULL AS INT)
    + CAST(session_campaign IS NULL AND campaign IS NOT NULL AS INT) AS repaired
FROM stg_sessions s
LEFT JOIN first_tags t ON s.user_pseudo_id IS NOT DISTINCT FROM t.user_pseudo_id AND s.ga_session_id = t.ga_session_id
)
