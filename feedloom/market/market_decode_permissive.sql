-- uses: market.decoded_orders
SELECT partition_no, record_offset, symbol, trade_type, bid_price, order_quantity, epoch_seconds,
    CASE WHEN epoch_seconds BETWEEN 0 AND 7258118399 THEN to_timestamp(epoch_seconds) END
        AS event_time
FROM decoded_orders
WHERE source_table = 'market_topic'
