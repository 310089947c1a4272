-- uses: campaign_fact
-- Quartiles of the numeric fact columns with linear interpolation (quantile_cont).
SELECT "column", count(v) AS "count", avg(v) AS mean, stddev_samp(v) AS std, min(v) AS "min",
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS "max"
FROM (UNPIVOT (SELECT CAST(impressions AS DOUBLE) AS impressions, CAST(clicks AS DOUBLE) AS clicks,
      CAST(sessions AS DOUBLE) AS sessions, CAST(conversions AS DOUBLE) AS conversions,
      CAST(conversions_incl_null AS DOUBLE) AS conversions_incl_null, revenue, ctr, cvr, aov,
      session_to_purchase_rate, cvr_incl_null, aov_incl_null FROM campaign_fact)
   ON COLUMNS(*) INTO NAME "column" VALUE v)
GROUP BY "column"
