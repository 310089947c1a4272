-- uses: campaign_fact
SELECT event_date,
  CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(conversions) AS BIGINT) AS conversions,
  sum(revenue) AS revenue
FROM campaign_fact
GROUP BY event_date
