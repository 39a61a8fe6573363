-- Topic records and feed messages together; source_table is the table or the feed channel.
-- uses: topics.json_records
FROM json_records
UNION ALL BY NAME
SELECT channel AS source_table,
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
        AS message
FROM feed_messages
WHERE kind = 'message' AND channel IN ('sensor-network', 'market-orders')
