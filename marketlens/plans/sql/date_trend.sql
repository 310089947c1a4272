-- uses: campaign_fact
SELECT event_date, CAST(dense_rank() OVER (ORDER BY event_date) - 1 AS BIGINT) AS trend,
  CAST(dense_rank() OVER (ORDER BY event_date) AS BIGINT) AS date_num
FROM (SELECT DISTINCT event_date FROM campaign_fact WHERE event_date IS NOT NULL)
