-- Each sensor message with a list of its six members, and each member's fault, if any.
-- uses: feeds.json_messages
SELECT *, [
    {
        'position': position,
        'name': name,
        'kind': json_type(message, name),
        'text': message ->> name,
        'fault': CASE
            WHEN coalesce(json_type(message, name), 'NULL') = 'NULL' THEN 1
            WHEN name = 'timestamp' THEN CASE
                WHEN json_type(message, name) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 2
                WHEN try_cast(message ->> name AS BIGINT) IS NULL THEN 4
                WHEN try_cast(message ->> name AS DOUBLE) % 1 != 0 THEN 4
            END
            WHEN json_type(message, name) != 'VARCHAR' THEN 2
            WHEN name != 'sensor_uuid' AND NOT regexp_full_match(
                message ->> name,
                '\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?|NaN|Infinity)\s*'
            ) THEN 3
        END
    }
    FOR name, position IN [
        'sensor_uuid', 'photosensor', 'radiation_level', 'humidity', 'ambient_temperature',
        'timestamp'
    ]
] AS members,
    [try_cast(regexp_replace(m.text, '[dDfF]\s*$', '') AS DOUBLE) FOR m IN members] AS numbers,
    members[1].text AS sensor_uuid,
    numbers[2] AS photosensor,
    numbers[3] AS radiation_level,
    numbers[4] AS humidity,
    numbers[5] AS ambient_temperature,
    try_cast(members[6].text AS BIGINT) AS epoch_seconds,
    list_min([[m.fault, m.position] FOR m IN members IF m.fault IS NOT NULL]) AS first_fault
FROM json_messages
WHERE source_table IN ('sensor_topic', 'sensor-network')
