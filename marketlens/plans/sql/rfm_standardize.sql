-- uses: rfm_features
SELECT user_id,
  coalesce((Recency - avg(Recency) OVER ()) / nullif(stddev_pop(Recency) OVER (), 0), 0.0) AS R_z,
  coalesce((Frequency - avg(Frequency) OVER ()) / nullif(stddev_pop(Frequency) OVER (), 0), 0.0) AS F_z,
  coalesce((Monetary - avg(Monetary) OVER ()) / nullif(stddev_pop(Monetary) OVER (), 0), 0.0) AS M_z
FROM rfm_features
