-- uses: user_activity
-- A user's representative attribute is NULL only when none of their events carries one.
SELECT CAST(count(*) AS BIGINT) AS users,
  CAST(count_if(a.device IS NULL) AS BIGINT) AS null_device,
  CAST(count_if(a.country IS NULL) AS BIGINT) AS null_country,
  CAST(count_if(a.platform IS NULL) AS BIGINT) AS null_platform
FROM user_activity AS u
LEFT JOIN (SELECT user_pseudo_id, max(device.category) AS device, max(geo.country) AS country, max(platform) AS platform
           FROM web_events GROUP BY user_pseudo_id) AS a
  ON u.user_pseudo_id = a.user_pseudo_id
