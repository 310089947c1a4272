-- uses: campaign_fact
-- One row per fact column: type, non-NULL count and exact summary statistics of numbers.
SELECT c AS "column", t AS data_type, CAST(nn AS BIGINT) AS non_null,
  CASE WHEN t IN ('bigint', 'double') THEN CAST(nn AS BIGINT) END AS "count",
  mean, std, "min", p25, p50, p75, "max"
FROM (
  SELECT 'event_date' AS c, 'date' AS t, count(event_date) AS nn, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS "min",
    NULL::DOUBLE AS p25, NULL::DOUBLE AS p50, NULL::DOUBLE AS p75, NULL::DOUBLE AS "max" FROM campaign_fact
  UNION ALL SELECT 'source', 'string', count(source), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM campaign_fact
  UNION ALL SELECT 'medium', 'string', count(medium), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM campaign_fact
  UNION ALL SELECT 'campaign', 'string', count(campaign), NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM campaign_fact
  UNION ALL
  SELECT "column", CASE WHEN "column" IN ('impressions', 'clicks', 'sessions', 'conversions', 'conversions_incl_null') THEN 'bigint' ELSE 'double' END,
    count(v), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25), quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v)
  FROM (SELECT CAST(impressions AS DOUBLE) AS impressions, CAST(clicks AS DOUBLE) AS clicks,
        CAST(sessions AS DOUBLE) AS sessions, CAST(conversions AS DOUBLE) AS conversions,
        CAST(conversions_incl_null AS DOUBLE) AS conversions_incl_null, revenue, ctr, cvr, aov,
        session_to_purchase_rate, cvr_incl_null, aov_incl_null FROM campaign_fact)
    UNPIVOT INCLUDE NULLS (v FOR "column" IN (impressions, clicks, sessions, conversions, conversions_incl_null,
        revenue, ctr, cvr, aov, session_to_purchase_rate, cvr_incl_null, aov_incl_null))
  GROUP BY "column"
)
