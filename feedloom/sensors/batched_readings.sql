-- Each reading with its 3-minute batch, the greatest event time before it, and its window ends.
-- uses: sensors.timed_readings
WITH batched AS (SELECT *,
    floor(epoch(arrived_at) / 180)::BIGINT * 180 AS batch FROM timed_readings)
SELECT *, [epoch_seconds // 300 * 300 + ahead FOR ahead IN [300, 600, 900]] AS window_ends,
    (SELECT max(epoch_seconds) FROM batched WHERE batch < this.batch) AS seen
FROM batched AS this
