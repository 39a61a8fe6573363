-- uses: sensors.timed_readings
SELECT sensor_uuid, count(*) AS reading_count, count(*) FILTER (abs(ahead) > 86400) AS reset_count,
    quantile_disc(ahead, 0.5) FILTER (abs(ahead) <= 86400) AS median_ahead_seconds,
    max(ahead) FILTER (abs(ahead) <= 86400) AS max_ahead_seconds
FROM (SELECT *, epoch_seconds - floor(epoch(arrived_at))::BIGINT AS ahead FROM timed_readings)
GROUP BY sensor_uuid
