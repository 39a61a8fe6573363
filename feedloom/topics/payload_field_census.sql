-- uses: topics.json_records
SELECT source_table, member.key AS field_name,
    CASE
        WHEN message IS NULL THEN 'unreadable'
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_kind,
    count(*) AS record_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM json_records LEFT JOIN json_each(message) AS member ON true
WHERE message IS NULL OR member.key IS NOT NULL
GROUP BY ALL
