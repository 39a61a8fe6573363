-- uses: sensors.timed_readings
SELECT sensor_uuid, to_timestamp(epoch_seconds // 900 * 900) AS start_time,
    to_timestamp(epoch_seconds // 900 * 900 + 900) AS end_time,
    avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg,
    max(radiation) AS max_radiation_level, count(*) AS reading_count
FROM timed_readings
GROUP BY ALL
