-- uses: sensors.timed_readings
SELECT grain, to_timestamp(epoch_seconds // length * length) AS start_time, sensor_uuid,
    count(*) AS reading_count, count(DISTINCT sensor_uuid) AS sensor_count,
    avg(temperature) AS temp_avg, min(temperature) AS temp_min, max(temperature) AS temp_max,
    avg(humidity) AS humidity_avg, max(radiation) AS max_radiation_level
FROM (
    SELECT *, unnest(['quarter_hour', 'hour', 'day']) AS grain, unnest([900, 3600, 86400]) AS length
    FROM timed_readings
)
GROUP BY grain, start_time, ROLLUP (sensor_uuid)
