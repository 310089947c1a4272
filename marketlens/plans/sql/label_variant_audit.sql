-- uses: stg_events
SELECT field, min(lower(trim(variant))) OVER same AS label_key, variant, rows, users, count(*) OVER same AS variants
FROM (
  SELECT field, variant, count(*) AS rows, count(DISTINCT user_pseudo_id) AS users
  FROM (
    SELECT user_pseudo_id,
      unnest([{'field': 'source', 'variant': source}, {'field': 'medium', 'variant': medium}, {'field': 'campaign', 'variant': campaign}], recursive := true)
    FROM stg_events
  ) AS labels
  WHERE variant IS NOT NULL GROUP BY ALL
) AS variants
WINDOW same AS (PARTITION BY field, strip_accents(lower(trim(variant))))
QUALIFY count(*) OVER same > 1
ORDER BY field, label_key, rows DESC, variant
