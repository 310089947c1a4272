-- uses: date_trend
SELECT event_date, trend, CAST(isodow(event_date) - 1 AS INTEGER) AS weekday,
  CAST(isodow(event_date) = 2 AS INTEGER) AS dow_1, CAST(isodow(event_date) = 3 AS INTEGER) AS dow_2,
  CAST(isodow(event_date) = 4 AS INTEGER) AS dow_3, CAST(isodow(event_date) = 5 AS INTEGER) AS dow_4,
  CAST(isodow(event_date) = 6 AS INTEGER) AS dow_5, CAST(isodow(event_date) = 7 AS INTEGER) AS dow_6
FROM date_trend
