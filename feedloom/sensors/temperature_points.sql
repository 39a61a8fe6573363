-- The mean temperature of each sensor and second, with the sensor's next such point.
-- uses: sensors.timed_readings
SELECT sensor_uuid, epoch_seconds AS second, avg(temperature) AS value,
    lead(epoch_seconds) OVER in_time AS next_second,
    lead(avg(temperature)) OVER in_time AS next_value
FROM timed_readings
WHERE temperature IS NOT NULL
GROUP BY sensor_uuid, epoch_seconds
WINDOW in_time AS (PARTITION BY sensor_uuid ORDER BY epoch_seconds)
