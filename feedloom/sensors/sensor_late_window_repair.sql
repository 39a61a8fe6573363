-- uses: sensors.batched_readings
SELECT sensor_uuid, to_timestamp(ending - 900) AS start_time, to_timestamp(ending) AS end_time,
    count(*) FILTER (ending <= seen - 300) AS late_count, count(*) - late_count AS on_time_count,
    avg(temperature) FILTER (seen IS NULL OR ending > seen - 300) AS streamed_temp_avg,
    avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg,
    max(radiation) AS max_radiation_level
FROM (SELECT *, unnest(window_ends) AS ending FROM batched_readings)
GROUP BY sensor_uuid, ending
HAVING late_count > 0
