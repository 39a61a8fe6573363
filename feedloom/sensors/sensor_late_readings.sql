-- uses: sensors.batched_readings
SELECT reading_id, sensor_uuid, event_time, to_timestamp(batch) AS batch_start,
    to_timestamp(seen - 300) AS watermark_time,
    len([ending FOR ending IN window_ends IF ending <= seen - 300])::INTEGER AS windows_lost
FROM batched_readings
WHERE windows_lost > 0
