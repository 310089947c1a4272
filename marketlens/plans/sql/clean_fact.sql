-- uses: campaign_fact
SELECT * REPLACE (coalesce(source, '(none)') AS source, coalesce(medium, '(none)') AS medium,
                  coalesce(campaign, '(none)') AS campaign),
  coalesce(source, '(none)') || ' / ' || coalesce(medium, '(none)') AS channel
FROM campaign_fact
