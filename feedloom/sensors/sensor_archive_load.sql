-- uses: sensors.sensor_decode_strict
SELECT partition_no, timezone('UTC', event_time)::DATE AS event_date, count(*) AS record_count,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    count(DISTINCT sensor_uuid) FILTER (event_time IS NOT NULL) AS sensor_count
FROM sensor_topic LEFT JOIN sensor_decode_strict USING (partition_no, record_offset)
GROUP BY ALL
