SELECT message_id, if(channel = 'sensor-network', 'iot-sensor', 'market-orders') AS topic,
    NULL::VARCHAR AS record_key, body AS payload
FROM feed_messages
WHERE kind = 'message' AND body IS NOT NULL AND channel IN ('sensor-network', 'market-orders')
