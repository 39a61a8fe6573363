-- uses: market.timed_orders
SELECT order_id, event_time, strftime(clock, '%Y-%m-%d %H:%M:%S') AS local_text,
    ((epoch(clock) - second) / 60)::INTEGER AS utc_offset_minutes,
    clock IN (
        timezone('America/New_York', to_timestamp(second - 3600)),
        timezone('America/New_York', to_timestamp(second + 3600))
    ) AS ambiguous
FROM market_orders
LEFT JOIN (
    SELECT order_id, event_time, epoch_seconds AS second,
        timezone('America/New_York', event_time) AS clock
    FROM timed_orders
) USING (order_id)
