SELECT partition_no, record_offset,
    min(record_offset) FILTER (arrived_at >= TIMESTAMPTZ '2024-11-03 00:07:00+00')
        OVER (PARTITION BY partition_no) AS start_offset,
    arrived_at, payload
FROM market_topic
QUALIFY record_offset >= start_offset
