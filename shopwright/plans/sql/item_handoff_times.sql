WITH scans AS (
    SELECT order_id, order_item_id,
           min(strptime(event_time, '%Y-%m-%d %H:%M:%S')) FILTER (lower(trim(event)) = 'handed_over') AS handed_over_at,
           min(strptime(event_time, '%Y-%m-%d %H:%M:%S')) FILTER (lower(trim(event)) = 'delivered') AS delivered_at
    FROM shop_item_events GROUP BY 1, 2)
SELECT i.order_id, i.order_item_id, i.seller_id, handed_over_at, delivered_at,
       date_diff('second', strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'), handed_over_at) / 3600.0 AS handoff_hours,
       date_diff('second', min(handed_over_at) OVER (PARTITION BY i.order_id), handed_over_at) / 3600.0 AS hours_after_first,
       handed_over_at > strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS late
FROM shop_order_items i LEFT JOIN scans s ON s.order_id = i.order_id AND s.order_item_id = i.order_item_id
LEFT JOIN shop_orders o ON o.order_id = i.order_id
