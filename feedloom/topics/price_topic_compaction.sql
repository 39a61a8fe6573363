SELECT partition_no, record_offset, record_key, payload, count(*) OVER by_key - 1 AS superseded
FROM price_topic
WHERE record_key IS NOT NULL
WINDOW by_key AS (PARTITION BY partition_no, record_key)
QUALIFY record_offset = max(record_offset) OVER by_key AND payload IS NOT NULL
