-- uses: sensors.timed_readings
WITH gaps AS (
    SELECT *, epoch_seconds - lag(epoch_seconds)
        OVER (PARTITION BY sensor_uuid ORDER BY epoch_seconds) AS gap
    FROM timed_readings
), numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY sensor_uuid ORDER BY epoch_seconds)
        AS session
    FROM gaps
)
SELECT sensor_uuid, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS reading_count, avg(temperature) AS temp_avg
FROM numbered
GROUP BY sensor_uuid, session
HAVING max(epoch_seconds) + 600 <= (SELECT max(epoch_seconds) - 300 FROM timed_readings)
