-- uses: campaign_fact
SELECT * FROM campaign_fact WHERE conversions > sessions ORDER BY event_date DESC
