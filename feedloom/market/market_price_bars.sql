-- uses: market.timed_orders
SELECT symbol, to_timestamp(epoch_seconds // 300 * 300) AS start_time,
    first(price ORDER BY epoch_seconds, order_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY epoch_seconds, order_id) AS close_price,
    sum(order_quantity)::BIGINT AS volume,
    sum(price * order_quantity) / sum(order_quantity) AS weighted_price, count(*) AS order_count
FROM timed_orders
WHERE symbol IS NOT NULL AND price > 0 AND order_quantity > 0
GROUP BY ALL
