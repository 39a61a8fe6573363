-- uses: sensors.timed_readings
SELECT first(reading_id ORDER BY epoch_seconds, reading_id) AS first_reading_id, sensor_uuid,
    min(event_time) AS first_time, max(event_time) AS last_time,
    temperature AS ambient_temperature, count(*) AS reading_count
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_uuid ORDER BY epoch_seconds, reading_id)
        - row_number() OVER (PARTITION BY sensor_uuid, temperature ORDER BY epoch_seconds,
            reading_id)
            AS run
    FROM timed_readings
    WHERE temperature IS NOT NULL
)
GROUP BY sensor_uuid, temperature, run
HAVING count(DISTINCT epoch_seconds) >= 5 AND max(epoch_seconds) - min(epoch_seconds) >= 600
