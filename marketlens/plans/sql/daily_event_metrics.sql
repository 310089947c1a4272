-- uses: stg_events
SELECT event_date, source, medium, campaign,
  CAST(count_if(event_name = 'page_view') AS BIGINT) AS impressions,
  CAST(count_if(event_name = 'click') AS BIGINT) AS clicks
FROM stg_events
GROUP BY ALL
