-- uses: clean_fact
-- Default launch: the first launch_calendar row (a channel launch).
SELECT event_date, channel, campaign, conversions, revenue,
  CAST(coalesce(lower(channel) = (SELECT lower(treated_value) FROM launch_calendar ORDER BY launch_id LIMIT 1), false) AS INTEGER) AS treated,
  CAST(coalesce(event_date >= (SELECT launch_date FROM launch_calendar ORDER BY launch_id LIMIT 1), false) AS INTEGER) AS post
FROM clean_fact
