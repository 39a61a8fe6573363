-- uses: market.decoded_orders
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, count(*) AS record_count,
    count(*) - count(symbol) AS without_symbol,
    count(*) - count(trade_type) AS without_trade_type,
    count(*) - count(bid_price) AS without_bid_price,
    count(*) - count(order_quantity) AS without_order_quantity,
    count(*) - count(*) FILTER (epoch_seconds BETWEEN 0 AND 7258118399) AS without_event_time
FROM decoded_orders
WHERE source_table = 'market_topic'
GROUP BY ALL
