-- uses: stg_events, campaign_fact
SELECT DISTINCT e.event_date
FROM stg_events AS e
WHERE e.event_date IS NOT NULL
  AND e.event_date NOT IN (SELECT event_date FROM campaign_fact WHERE event_date IS NOT NULL)
ORDER BY e.event_date DESC
