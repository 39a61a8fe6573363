-- The valid records of all partitions of the price topic.
-- uses: topics.json_records
SELECT partition_no, record_offset, decode(record_key) AS record_key,
    message ->> 'date' AS price_date,
    message ->> 'symbol' AS symbol, try_cast(message ->> 'price' AS DOUBLE) AS price, arrived_at
FROM json_records
WHERE source_table = 'price_topic'
    AND json_type(message, 'date') = 'VARCHAR' AND json_type(message, 'symbol') = 'VARCHAR'
    AND json_type(message, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
