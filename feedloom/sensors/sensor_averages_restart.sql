-- uses: sensors.windowed_messages
WITH runs AS (
    SELECT *, arrived_at < TIMESTAMPTZ '2024-11-03 00:07:00+00' AS in_first_run,
        coalesce(start + 900 <= max(epoch_seconds) FILTER (in_first_run) OVER () - 300, false)
            AS closed_by_first_run
    FROM windowed_messages
    WHERE source_table = 'sensor_topic'
)
SELECT sensor_uuid, to_timestamp(start) AS start_time, to_timestamp(start + 900) AS end_time,
    avg(temperature) AS temp_avg, avg(humidity) AS humidity_avg,
    try_cast(trunc(max(radiation)) AS INTEGER) AS max_radiation_level,
    count(*) AS reading_count, if(closed_by_first_run, 1, 2) AS run_no
FROM runs
WHERE start + 900 <= watermark AND (in_first_run OR NOT closed_by_first_run)
GROUP BY ALL
