-- uses: sensors.temperature_points
SELECT sensor_uuid, to_timestamp(held // 900 * 900) AS start_time, count(*) AS covered_seconds,
    avg(value) AS temp_avg
FROM (SELECT *, unnest(range(second, least(next_second, second + 900))) AS held
    FROM temperature_points)
GROUP BY ALL
