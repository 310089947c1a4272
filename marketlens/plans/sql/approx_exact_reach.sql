-- uses: stg_events
-- Exact distinct users per export date and channel, the target of the approximate reach.
SELECT event_date, coalesce(source, '(none)') || ' / ' || coalesce(medium, '(none)') AS channel,
  CAST(count(DISTINCT user_pseudo_id) AS BIGINT) AS users
FROM stg_events WHERE event_date IS NOT NULL AND user_pseudo_id IS NOT NULL
GROUP BY 1, 2
