-- uses: dim_customers
SELECT CAST(count_if(recency_days < 0) AS BIGINT) AS negative_recency,
  CAST(count_if(purchases_count < 0) AS BIGINT) AS negative_purchases,
  CAST(count_if(total_revenue < 0) AS BIGINT) AS negative_revenue
FROM dim_customers
