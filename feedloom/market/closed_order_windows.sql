-- uses: market.windowed_orders
SELECT source_table, symbol, trade_type,
    to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    avg(price) AS avg_bid_price, max(price) AS max_bid_price, min(price) AS min_bid_price,
    avg(order_quantity) AS avg_order_qty, max(order_quantity) AS max_order_qty,
    min(order_quantity) AS min_order_qty, count(*) AS order_count
FROM windowed_orders
WHERE start + 900 <= watermark
GROUP BY ALL
