WITH delivered AS (
    SELECT *,
        least(greatest(floor(epoch(arrived_at - TIMESTAMPTZ '2024-11-02 06:07:00+00') / 21600), 1),
            4)
            AS delivery_no
    FROM sensor_readings
    WHERE epoch_seconds BETWEEN 0 AND 7258118399
)
SELECT DISTINCT sensor_uuid, to_timestamp(epoch_seconds) AS event_time, photosensor,
    radiation_level,
    humidity, ambient_temperature
FROM delivered AS this
WHERE epoch_seconds > (
    SELECT coalesce(max(epoch_seconds), 0) - 300 FROM delivered WHERE delivery_no < this.delivery_no
)
