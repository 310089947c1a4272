-- uses: stg_purchases
SELECT currency, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT transaction_id) AS BIGINT) AS transactions,
  coalesce(sum(line_revenue), 0.0) AS revenue,
  CAST(count_if(price IS NULL) AS BIGINT) AS null_price_lines,
  CAST(count_if(price < 0) AS BIGINT) AS negative_price_lines
FROM stg_purchases GROUP BY currency
