-- The records of all three topics, with the payload as JSON if it is exactly one object.
SELECT * EXCLUDE (body),
    CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
        AS message
FROM (
    SELECT 'sensor_topic' AS source_table, *, try(decode(payload)) AS body FROM sensor_topic
    UNION ALL
    SELECT 'market_topic', *, try(decode(payload)) FROM market_topic
    UNION ALL
    SELECT 'price_topic', *, try(decode(payload)) FROM price_topic
)
