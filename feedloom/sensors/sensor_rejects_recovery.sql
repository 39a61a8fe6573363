-- uses: sensors.sensor_members
SELECT partition_no, record_offset, sensor_uuid, photosensor, radiation_level, humidity,
    ambient_temperature, epoch_seconds,
    len([
        m FOR m IN members
        IF (m.position BETWEEN 2 AND 5 AND m.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        OR (m.position = 6 AND m.kind = 'VARCHAR' AND regexp_full_match(m.text, '[0-9]+')
            AND epoch_seconds IS NOT NULL)
    ])::INTEGER AS repaired_fields
FROM sensor_members
WHERE source_table = 'sensor_topic' AND repaired_fields > 0
    AND repaired_fields = len([m FOR m IN members IF m.fault IS NOT NULL])
