-- uses: clean_fact
SELECT channel,
  CAST(sum(impressions) AS BIGINT) AS impressions,
  CAST(sum(clicks) AS BIGINT) AS clicks,
  CAST(sum(conversions) AS BIGINT) AS conversions,
  sum(revenue) AS revenue,
  sum(clicks) / nullif(sum(impressions), 0) AS CTR,
  sum(conversions) / nullif(sum(clicks), 0) AS CVR,
  sum(revenue) / nullif(sum(conversions), 0) AS AOV
FROM clean_fact
GROUP BY channel
