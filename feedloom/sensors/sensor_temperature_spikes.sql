-- uses: sensors.timed_readings
SELECT *, (ambient_temperature - history_mean) / history_deviation AS score
FROM (
    SELECT reading_id, sensor_uuid, event_time, temperature AS ambient_temperature,
        count(*) OVER history AS history_count, avg(temperature) OVER history AS history_mean,
        stddev_samp(temperature) OVER history AS history_deviation
    FROM timed_readings
    WHERE temperature IS NOT NULL
    WINDOW history AS (
        PARTITION BY sensor_uuid ORDER BY epoch_seconds RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING
    )
)
WHERE history_count >= 10 AND history_deviation >= 0.05 AND abs(score) > 4
