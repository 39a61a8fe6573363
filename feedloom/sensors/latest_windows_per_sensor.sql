-- uses: sensors.sensor_averages_compaction
SELECT sensor_uuid,
    (row_number() OVER (PARTITION BY sensor_uuid ORDER BY start_time DESC, end_time))::INTEGER
        AS recency,
    start_time, end_time, temp_avg, humidity_avg, max_radiation_level
FROM sensor_averages_compaction
QUALIFY recency <= 3
