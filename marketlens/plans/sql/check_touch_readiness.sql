-- uses: stg_traffic_touches
SELECT CAST(count(*) AS BIGINT) AS touches,
  CAST(count_if(source IS NULL AND medium IS NULL AND campaign IS NULL) AS BIGINT) AS empty_labels
FROM stg_traffic_touches
