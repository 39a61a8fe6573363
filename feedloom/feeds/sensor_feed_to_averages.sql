-- uses: sensors.closed_sensor_windows
SELECT * EXCLUDE (source_table) FROM closed_sensor_windows WHERE source_table = 'sensor-network'
