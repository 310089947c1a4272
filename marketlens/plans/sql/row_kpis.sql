-- uses: clean_fact
SELECT *, clicks / nullif(impressions, 0) AS CTR_calc, conversions / nullif(clicks, 0) AS CVR_calc,
  revenue / nullif(conversions, 0) AS AOV_calc
FROM clean_fact
