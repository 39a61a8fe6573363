-- uses: market.timed_orders
SELECT symbol, to_timestamp(epoch_seconds // 3600 * 3600) AS hour_start,
    count(*) FILTER (kind = 'limit') AS limit_count,
    count(*) FILTER (kind = 'market') AS market_count,
    count(*) FILTER (kind = 'day') AS day_count,
    count(*) FILTER (kind = 'stop') AS stop_count,
    count(*) FILTER (kind = 'fill or kill') AS fill_or_kill_count,
    count(*) FILTER (kind = 'good till cancel') AS good_till_cancel_count,
    count(*) - limit_count - market_count - day_count - stop_count - fill_or_kill_count
        - good_till_cancel_count AS other_count,
    count(*) AS order_count
FROM (
    SELECT *, if(strlen(trade_type) = length(trade_type), lower(trim(trade_type, ' ')), NULL)
        AS kind
    FROM timed_orders
)
WHERE symbol IS NOT NULL
GROUP BY symbol, hour_start
