SELECT e.event_date, e.event_timestamp, e.event_name, e.user_pseudo_id,
  i.item.item_id AS item_id, i.item.item_name AS item_name, i.item.item_brand AS item_brand,
  i.item.item_category AS item_category, i.item.price AS price, i.item.quantity AS quantity
FROM web_events AS e
LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(e.items) > 0 THEN e.items ELSE [NULL] END) AS item) AS i ON TRUE
