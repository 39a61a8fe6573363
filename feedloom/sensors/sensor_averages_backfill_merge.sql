-- uses: sensors.sensor_averages_compaction, sensors.sensor_sliding_windows
SELECT sensor_uuid, start_time, end_time,
    if(reading_count IS NULL, target.temp_avg::DOUBLE, source.temp_avg) AS temp_avg,
    if(reading_count IS NULL, target.humidity_avg::DOUBLE, source.humidity_avg) AS humidity_avg,
    if(reading_count IS NULL, target.max_radiation_level,
        try_cast(trunc(source.max_radiation_level) AS INTEGER)) AS max_radiation_level,
    CASE WHEN reading_count IS NULL THEN 'kept' WHEN versions IS NULL THEN 'inserted'
        ELSE 'replaced' END
        AS action
FROM sensor_averages_compaction AS target
FULL JOIN sensor_sliding_windows AS source USING (sensor_uuid, start_time, end_time)
