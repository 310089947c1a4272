-- uses: dim_customers
-- Missing recency takes the exact median; without any recency, days from the latest last-seen date.
SELECT user_pseudo_id AS user_id,
  CASE WHEN isfinite(r) THEN r ELSE 0.0 END AS Recency,
  CASE WHEN isfinite(CAST(purchases_count AS DOUBLE)) THEN CAST(purchases_count AS DOUBLE) ELSE 0.0 END AS Frequency,
  CASE WHEN isfinite(total_revenue) THEN total_revenue ELSE 0.0 END AS Monetary
FROM (
  SELECT *,
    CASE WHEN (SELECT count(recency_days) FROM dim_customers) > 0
      THEN coalesce(CAST(recency_days AS DOUBLE), (SELECT median(CAST(recency_days AS DOUBLE)) FROM dim_customers))
      ELSE coalesce(CAST((SELECT max(last_seen_date) FROM dim_customers) - last_seen_date AS DOUBLE),
                    (SELECT CAST(max(last_seen_date) - min(last_seen_date) AS DOUBLE) FROM dim_customers))
    END AS r
  FROM dim_customers
)
