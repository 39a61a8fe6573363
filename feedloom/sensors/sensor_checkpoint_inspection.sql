-- uses: sensors.windowed_messages
SELECT sensor_uuid, to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg,
    try_cast(trunc(max(radiation)) AS INTEGER) AS max_radiation_level,
    to_timestamp(watermark) AS watermark_time
FROM windowed_messages
WHERE source_table = 'sensor_topic' AND start + 900 > watermark
GROUP BY ALL
