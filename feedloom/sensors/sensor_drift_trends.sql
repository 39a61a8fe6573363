-- uses: sensors.timed_readings
WITH used AS (
    SELECT sensor_uuid, radiation,
        (epoch_seconds - max(epoch_seconds) OVER (PARTITION BY sensor_uuid)) / 86400 AS day
    FROM timed_readings
    WHERE radiation IS NOT NULL AND abs(epoch_us(event_time) - epoch_us(arrived_at)) <= 86400e6
), lines AS (
    SELECT sensor_uuid, regr_slope(radiation, day) AS drift_per_day,
        regr_intercept(radiation, day) AS level_now
    FROM used
    GROUP BY sensor_uuid
    HAVING count(DISTINCT day) >= 20
)
SELECT sensor_uuid, count(*) AS reading_count, drift_per_day, level_now,
    sqrt(avg((radiation - level_now - drift_per_day * day) ** 2)) AS rmse
FROM used JOIN lines USING (sensor_uuid)
GROUP BY ALL
