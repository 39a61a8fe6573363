-- Each valid sensor message once per sliding window, with its source's final watermark.
-- uses: sensors.sensor_members
SELECT source_table, arrived_at, sensor_uuid, epoch_seconds,
    if(isfinite(ambient_temperature), ambient_temperature, NULL) AS temperature,
    if(isfinite(humidity), humidity, NULL) AS humidity,
    if(isfinite(radiation_level), radiation_level, NULL) AS radiation,
    max(epoch_seconds) OVER (PARTITION BY source_table) - 300 AS watermark,
    epoch_seconds // 300 * 300 - unnest([0, 300, 600]) AS start
FROM sensor_members
WHERE first_fault IS NULL AND epoch_seconds BETWEEN 0 AND 7258118399
