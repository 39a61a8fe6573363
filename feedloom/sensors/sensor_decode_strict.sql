-- uses: sensors.sensor_members
SELECT partition_no, record_offset, sensor_uuid, photosensor, radiation_level, humidity,
    ambient_temperature, epoch_seconds,
    CASE WHEN epoch_seconds BETWEEN 0 AND 7258118399 THEN to_timestamp(epoch_seconds) END
        AS event_time
FROM sensor_members
WHERE source_table = 'sensor_topic' AND first_fault IS NULL
