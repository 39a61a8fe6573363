SELECT sensor_uuid, reading_id, to_timestamp(epoch_seconds) AS last_time, ambient_temperature,
    humidity, radiation_level, count(*) OVER (PARTITION BY sensor_uuid) AS reading_count,
    max(epoch_seconds) OVER () - epoch_seconds > 900 AS silent
FROM sensor_readings
WHERE epoch_seconds BETWEEN 0 AND 7258118399
QUALIFY row_number() OVER (PARTITION BY sensor_uuid ORDER BY epoch_seconds DESC,
    reading_id DESC) = 1
