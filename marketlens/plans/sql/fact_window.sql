-- uses: campaign_fact
SELECT * FROM campaign_fact WHERE event_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
