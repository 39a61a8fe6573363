-- uses: sensors.sensor_decode_rejects
SELECT partition_no, stop_offset,
    count(*) FILTER (stop_offset IS NULL OR record_offset < stop_offset) AS records_before,
    count(*) FILTER (record_offset >= stop_offset) AS records_blocked,
    count(reason) AS invalid_records,
    bool_or(stop_offset IS NOT NULL) OVER () AS load_failed
FROM (
    SELECT partition_no, record_offset, reason,
        min(record_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_no)
            AS stop_offset
    FROM sensor_topic LEFT JOIN sensor_decode_rejects USING (partition_no, record_offset)
)
GROUP BY partition_no, stop_offset
