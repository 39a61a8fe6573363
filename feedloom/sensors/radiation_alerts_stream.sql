-- uses: sensors.timed_readings
WITH stretches AS (
    SELECT *, row_number() OVER in_order AS position,
        count(*) FILTER (radiation < 210) OVER in_order - (radiation < 210)::INTEGER AS stretch
    FROM timed_readings
    WHERE radiation IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor_uuid ORDER BY epoch_seconds, reading_id)
), opened AS (
    FROM stretches
    QUALIFY max(radiation) OVER (PARTITION BY sensor_uuid, stretch ORDER BY position) >= 215
)
SELECT arg_min(reading_id, position) AS opening_reading_id, sensor_uuid,
    min(event_time) AS opened_at,
    max(event_time) FILTER (radiation < 210) AS cleared_at, max(radiation) AS peak_level,
    count(*) FILTER (radiation >= 210) AS reading_count
FROM opened
GROUP BY sensor_uuid, stretch
