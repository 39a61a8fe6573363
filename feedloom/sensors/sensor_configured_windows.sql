-- uses: sensors.timed_readings
SELECT sensor_uuid, to_timestamp(start) AS start_time, to_timestamp(start + 3600) AS end_time,
    avg(light) AS light_avg, max(temperature) - min(temperature) AS temp_range,
    count(*) FILTER (humidity > 80) / nullif(count(humidity), 0) AS humid_share,
    count(*) AS reading_count
FROM (SELECT *, epoch_seconds // 1500 * 1500 - unnest([0, 1500, 3000]) AS start FROM timed_readings)
WHERE epoch_seconds < start + 3600
GROUP BY ALL
