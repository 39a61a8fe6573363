-- uses: sensors.temperature_points
SELECT sensor_uuid, to_timestamp(second) AS grid_time, value AS temperature,
    0::BIGINT AS gap_seconds
FROM temperature_points
WHERE second % 300 = 0
UNION ALL
SELECT sensor_uuid, to_timestamp(grid),
    value + (next_value - value) * (grid - second) / (next_second - second), next_second - second
FROM (
    SELECT *, unnest(range(second // 300 * 300 + 300, next_second, 300)) AS grid
    FROM temperature_points
    WHERE next_second - second <= 3600
)
