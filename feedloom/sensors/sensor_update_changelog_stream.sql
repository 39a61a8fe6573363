-- uses: sensors.timed_lines
WITH kept AS (
    FROM timed_lines AS this
    WHERE start + 900 > (
        SELECT coalesce(max(epoch_seconds), 0) - 300
        FROM timed_lines
        WHERE delivery_no < this.delivery_no
    )
)
SELECT DISTINCT ON (delivery_no, sensor_id, start)
    delivery_no, sensor_id, to_timestamp(start) AS start_time,
    to_timestamp(start + 900) AS end_time,
    count(*) OVER so_far AS line_count,
    avg(temperature) FILTER (isfinite(temperature)) OVER so_far AS temp_avg,
    avg(humidity) FILTER (isfinite(humidity)) OVER so_far AS humidity_avg
FROM kept
WINDOW so_far AS (PARTITION BY sensor_id, start ORDER BY delivery_no)
