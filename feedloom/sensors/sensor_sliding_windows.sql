-- uses: sensors.timed_readings
SELECT sensor_uuid, to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg,
    max(radiation) AS max_radiation_level, count(*) AS reading_count
FROM (SELECT *, epoch_seconds // 300 * 300 - unnest([0, 300, 600]) AS start FROM timed_readings)
GROUP BY ALL
