-- The orders of the topic and of the feed, with null for what doesn't fit.
-- uses: feeds.json_messages
SELECT source_table, partition_no, record_offset, arrived_at,
    message ->> 'symbol' AS symbol, message ->> 'trade_type' AS trade_type,
    if(json_type(message, 'bid_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
        try_cast(message ->> 'bid_price' AS DOUBLE), NULL) AS bid_price,
    if(json_type(message, 'order_quantity') LIKE '%INT',
        try_cast(message ->> 'order_quantity' AS BIGINT), NULL) AS order_quantity,
    if(json_type(message, 'timestamp') LIKE '%INT',
        try_cast(message ->> 'timestamp' AS BIGINT), NULL) AS epoch_seconds
FROM json_messages
WHERE source_table IN ('market_topic', 'market-orders')
