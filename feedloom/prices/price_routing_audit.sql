-- uses: prices.valid_prices
SELECT partition_no, record_offset, key_text AS record_key, symbol,
    if(key_text = 'AAPL', 0, 1) AS expected_partition,
    partition_no != expected_partition AS misrouted,
    symbol IS NOT NULL AND key_text IS DISTINCT FROM symbol AS key_mismatch
FROM (SELECT partition_no, record_offset, decode(record_key) AS key_text FROM price_topic)
LEFT JOIN valid_prices USING (partition_no, record_offset)
WHERE misrouted OR key_mismatch
