-- uses: campaign_fact
SELECT CAST(count(*) AS BIGINT) AS rows_in_fact,
  CAST(count_if(source IS NULL OR trim(source) = '') AS BIGINT) AS null_source,
  CAST(count_if(medium IS NULL OR trim(medium) = '') AS BIGINT) AS null_medium,
  CAST(count_if(campaign IS NULL OR trim(campaign) = '') AS BIGINT) AS null_campaign
FROM campaign_fact
