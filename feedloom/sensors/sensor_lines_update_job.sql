-- uses: sensors.timed_lines
SELECT sensor_id, to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    avg(temperature) FILTER (isfinite(temperature)) AS temp_avg,
    avg(humidity) FILTER (isfinite(humidity)) AS humidity_avg
FROM timed_lines
GROUP BY ALL
