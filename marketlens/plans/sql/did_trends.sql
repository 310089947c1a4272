-- uses: did_panel
SELECT date, coalesce(sum(CASE WHEN treated = 0 THEN conversions END), 0)::DOUBLE AS Control,
  coalesce(sum(CASE WHEN treated = 1 THEN conversions END), 0)::DOUBLE AS Treated
FROM did_panel GROUP BY date
