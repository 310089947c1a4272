-- uses: campaign_fact
SELECT "column", null_fraction FROM (
  UNPIVOT (SELECT
    avg(CAST(event_date IS NULL AS DOUBLE)) AS event_date, avg(CAST(source IS NULL AS DOUBLE)) AS source,
    avg(CAST(medium IS NULL AS DOUBLE)) AS medium, avg(CAST(campaign IS NULL AS DOUBLE)) AS campaign,
    avg(CAST(impressions IS NULL AS DOUBLE)) AS impressions, avg(CAST(clicks IS NULL AS DOUBLE)) AS clicks,
    avg(CAST(sessions IS NULL AS DOUBLE)) AS sessions, avg(CAST(conversions IS NULL AS DOUBLE)) AS conversions,
    avg(CAST(conversions_incl_null IS NULL AS DOUBLE)) AS conversions_incl_null,
    avg(CAST(revenue IS NULL OR isnan(revenue) AS DOUBLE)) AS revenue,
    avg(CAST(ctr IS NULL OR isnan(ctr) AS DOUBLE)) AS ctr, avg(CAST(cvr IS NULL OR isnan(cvr) AS DOUBLE)) AS cvr,
    avg(CAST(aov IS NULL OR isnan(aov) AS DOUBLE)) AS aov,
    avg(CAST(session_to_purchase_rate IS NULL OR isnan(session_to_purchase_rate) AS DOUBLE)) AS session_to_purchase_rate,
    avg(CAST(cvr_incl_null IS NULL OR isnan(cvr_incl_null) AS DOUBLE)) AS cvr_incl_null,
    avg(CAST(aov_incl_null IS NULL OR isnan(aov_incl_null) AS DOUBLE)) AS aov_incl_null
  FROM campaign_fact) ON COLUMNS(*) INTO NAME "column" VALUE null_fraction)
ORDER BY null_fraction DESC, "column" ASC
LIMIT 10
