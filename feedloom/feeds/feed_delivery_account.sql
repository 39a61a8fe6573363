SELECT to_timestamp(floor(epoch(published_at) / 3600) * 3600) AS hour_start, channel,
    CASE
        WHEN kind IN ('status', 'presence') THEN 'notice'
        WHEN kind != 'message' THEN 'unknown_kind'
        WHEN channel IN ('sensor-network', 'market-orders')
            THEN if(body IS NULL, 'no_body', 'landed')
        ELSE 'unmapped_channel'
    END AS outcome,
    count(*) AS delivery_count, count(*) FILTER (copy_no > 1) AS repeat_count
FROM (SELECT *, row_number() OVER (PARTITION BY message_id) AS copy_no FROM feed_messages)
GROUP BY ALL
