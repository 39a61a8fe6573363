-- The readings with an event time; measures that aren't finite are null.
SELECT reading_id, sensor_uuid, epoch_seconds, to_timestamp(epoch_seconds) AS event_time,
    arrived_at,
    if(isfinite(photosensor), photosensor, NULL) AS light,
    if(isfinite(radiation_level), radiation_level, NULL) AS radiation,
    if(isfinite(humidity), humidity, NULL) AS humidity,
    if(isfinite(ambient_temperature), ambient_temperature, NULL) AS temperature
FROM sensor_readings
WHERE epoch_seconds BETWEEN 0 AND 7258118399
