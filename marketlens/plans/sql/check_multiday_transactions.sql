-- uses: stg_purchases
SELECT transaction_id, CAST(count(DISTINCT event_date) AS BIGINT) AS distinct_dates
FROM stg_purchases
GROUP BY transaction_id
HAVING count(DISTINCT event_date) > 1
ORDER BY distinct_dates DESC, transaction_id ASC NULLS LAST
