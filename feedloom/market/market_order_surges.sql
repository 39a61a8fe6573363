-- uses: market.timed_orders
WITH periods AS (
    SELECT symbol, epoch_seconds // 300 AS period, count(*) AS orders
    FROM timed_orders
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT this.symbol, to_timestamp(this.period * 300) AS start_time, this.orders AS order_count,
    coalesce(sum(earlier.orders), 0)::BIGINT AS prior_hour_count
FROM periods AS this
LEFT JOIN periods AS earlier
    ON earlier.symbol = this.symbol AND earlier.period BETWEEN this.period - 12 AND this.period - 1
GROUP BY this.symbol, this.period, this.orders
HAVING order_count >= 5 AND 3 * order_count > prior_hour_count
