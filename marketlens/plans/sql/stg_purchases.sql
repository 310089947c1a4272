-- One row per item of each purchase event; no items keeps one NULL row.
SELECT
  CASE WHEN regexp_full_match(e.event_date, '[0-9]{8}') THEN CAST(try_strptime(e.event_date, '%Y%m%d') AS DATE) END AS event_date,
  make_timestamp(e.event_timestamp) AS purchase_ts,
  e.user_pseudo_id,
  list_filter(e.event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
  list_filter(e.event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS transaction_id,
  i.item.item_id AS item_id,
  i.item.item_name AS item_name,
  i.item.item_brand AS item_brand,
  i.item.item_category AS item_category,
  i.item.price AS price,
  i.item.quantity AS quantity,
  i.item.price * i.item.quantity AS line_revenue,
  list_filter(e.event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
  list_filter(e.event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
  list_filter(e.event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
  list_filter(e.event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign
FROM web_events AS e
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(e.items) > 0 THEN e.items ELSE [NULL] END) AS item) AS i ON TRUE
WHERE e.event_name = 'purchase'
