-- The decoded sensor lines that have an event time, with their window and delivery.
SELECT *, epoch_seconds // 900 * 900 AS start,
    least(greatest(floor(epoch(arrived_at - TIMESTAMPTZ '2024-11-02 06:07:00+00') / 21600), 1),
        4)::INTEGER
        AS delivery_no
FROM (
    SELECT arrived_at, message ->> 'sensor_id' AS sensor_id,
        if(json_type(message, 'timestamp') LIKE '%INT', try_cast(message ->> 'timestamp' AS BIGINT),
            NULL)
            AS epoch_seconds,
        if(json_type(message, 'temperature') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(message ->> 'temperature' AS DOUBLE), NULL) AS temperature,
        if(json_type(message, 'humidity') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
            try_cast(message ->> 'humidity' AS DOUBLE), NULL) AS humidity
    FROM (SELECT arrived_at,
        if(json_valid(line_text), line_text, NULL) AS message FROM sensor_lines)
)
WHERE epoch_seconds BETWEEN 0 AND 7258118399
