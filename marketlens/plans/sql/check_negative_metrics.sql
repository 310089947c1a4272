-- uses: campaign_fact
SELECT * FROM campaign_fact
WHERE impressions < 0 OR clicks < 0 OR sessions < 0 OR conversions < 0 OR revenue < 0
