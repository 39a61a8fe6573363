-- uses: sensors.timed_readings
WITH RECURSIVE periods AS MATERIALIZED (
    SELECT sensor_uuid, epoch_seconds // 300 * 300 AS start, avg(temperature) AS temp_avg,
        row_number() OVER (PARTITION BY sensor_uuid ORDER BY epoch_seconds // 300 * 300) AS position
    FROM timed_readings
    WHERE temperature IS NOT NULL
    GROUP BY sensor_uuid, start
), followed AS (
    SELECT *, temp_avg AS smoothed FROM periods WHERE position = 1
    UNION ALL
    SELECT this.*, if(this.start - last.start > 3600, this.temp_avg,
        smoothed + 0.3 * least(greatest(this.temp_avg - smoothed, -2), 2))
    FROM followed AS last
    JOIN periods AS this ON this.sensor_uuid = last.sensor_uuid
        AND this.position = last.position + 1
)
SELECT sensor_uuid, to_timestamp(start) AS start_time, temp_avg, smoothed FROM followed
