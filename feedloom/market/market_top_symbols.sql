-- uses: market.timed_orders
WITH volumes AS (
    SELECT start, symbol, sum(order_quantity)::BIGINT AS volume, count(*) AS order_count
    FROM (SELECT *, epoch_seconds // 300 * 300 - unnest([0, 300, 600]) AS start FROM timed_orders)
    WHERE symbol IS NOT NULL AND order_quantity > 0
    GROUP BY ALL
)
SELECT to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    (row_number() OVER (PARTITION BY start ORDER BY volume DESC, symbol))::INTEGER AS place,
    symbol, volume, order_count, volume / sum(volume) OVER (PARTITION BY start) AS volume_share
FROM volumes
QUALIFY place <= 10
