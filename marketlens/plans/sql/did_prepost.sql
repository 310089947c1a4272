-- uses: did_trends
SELECT 'Control' AS "group",
  avg(CASE WHEN date < (SELECT launch_date FROM launch_calendar ORDER BY launch_id LIMIT 1) THEN Control END) AS Pre_Avg,
  avg(CASE WHEN date >= (SELECT launch_date FROM launch_calendar ORDER BY launch_id LIMIT 1) THEN Control END) AS Post_Avg
FROM did_trends
UNION ALL
SELECT 'Treated',
  avg(CASE WHEN date < (SELECT launch_date FROM launch_calendar ORDER BY launch_id LIMIT 1) THEN Treated END),
  avg(CASE WHEN date >= (SELECT launch_date FROM launch_calendar ORDER BY launch_id LIMIT 1) THEN Treated END)
FROM did_trends
