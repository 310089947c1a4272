SELECT user_pseudo_id, CAST(count(*) AS BIGINT) AS total_events FROM web_events GROUP BY user_pseudo_id
