-- uses: label_treatment
SELECT date, treated, conversions, CAST(dense_rank() OVER (ORDER BY date) AS BIGINT) AS date_num,
  CAST(date >= (SELECT launch_date FROM launch_calendar ORDER BY launch_id LIMIT 1) AS INTEGER) AS post
FROM (SELECT event_date AS date, treated, CAST(sum(conversions) AS BIGINT) AS conversions
      FROM label_treatment WHERE event_date IS NOT NULL GROUP BY 1, 2)
ORDER BY date, treated
