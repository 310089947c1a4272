-- uses: clean_fact
SELECT d.event_date, c.channel,
  CAST(coalesce((SELECT sum(clicks) FROM clean_fact AS f WHERE f.event_date = d.event_date AND f.channel = c.channel), 0) AS BIGINT) AS clicks,
  CAST(d.conversions AS BIGINT) AS conversions
FROM (SELECT event_date, sum(conversions) AS conversions FROM clean_fact WHERE event_date IS NOT NULL GROUP BY 1) AS d,
     (SELECT DISTINCT channel FROM clean_fact) AS c
