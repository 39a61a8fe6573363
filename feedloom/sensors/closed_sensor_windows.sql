-- uses: sensors.windowed_messages
SELECT source_table, sensor_uuid,
    to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg,
    try_cast(trunc(max(radiation)) AS INTEGER) AS max_radiation_level
FROM windowed_messages
WHERE start + 900 <= watermark
GROUP BY ALL
