-- uses: sensors.sensor_sliding_windows
SELECT * FROM sensor_sliding_windows
