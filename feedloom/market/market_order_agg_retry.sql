-- uses: market.windowed_orders
WITH delivered AS (
    SELECT *,
        least(greatest(floor(epoch(arrived_at - TIMESTAMPTZ '2024-11-02 06:07:00+00') / 21600), 1),
            4)::INTEGER
            AS arrived_in
    FROM windowed_orders
    WHERE source_table = 'market_topic'
), closings AS (
    SELECT start, min(closer.arrived_in) AS delivery_no
    FROM (SELECT DISTINCT start FROM delivered)
    JOIN (SELECT arrived_in, max(epoch_seconds) AS latest FROM delivered GROUP BY ALL) AS closer
        ON start + 900 <= latest - 300
    GROUP BY start
)
SELECT symbol, trade_type, to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    avg(price) AS avg_bid_price, max(price) AS max_bid_price, min(price) AS min_bid_price,
    avg(order_quantity) AS avg_order_qty, max(order_quantity) AS max_order_qty,
    min(order_quantity) AS min_order_qty, count(*) AS order_count, delivery_no
FROM delivered JOIN closings USING (start)
WHERE arrived_in <= delivery_no
GROUP BY ALL
