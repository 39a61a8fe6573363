-- uses: sensors.timed_readings
SELECT sensor_uuid, to_timestamp(hour * 3600) AS start_time,
    to_timestamp(hour * 3600 + 3600) AS end_time,
    count(*) AS window_count, avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg,
    max(temperature) AS peak_temp_avg
FROM (
    SELECT sensor_uuid, epoch_seconds // 3600 AS hour, epoch_seconds // 900 AS quarter,
        avg(temperature) AS temperature, avg(humidity) AS humidity
    FROM timed_readings
    GROUP BY ALL
)
WHERE hour * 3600 + 3600 <= (SELECT max(epoch_seconds) - 300 FROM timed_readings)
GROUP BY ALL
