-- uses: topics.json_records
SELECT source_table, partition_no, count(*) AS record_count,
    min(record_offset) AS first_offset, max(record_offset) AS last_offset,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (skipped > 0) AS gap_count,
    count(*) - count(payload) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (is_reversal) AS time_reversals,
    count(*) / avg(count(*)) OVER (PARTITION BY source_table) AS load_ratio
FROM (
    SELECT *, record_offset - lag(record_offset) OVER in_order - 1 AS skipped,
        arrived_at < lag(arrived_at) OVER in_order AS is_reversal
    FROM json_records
    WINDOW in_order AS (PARTITION BY source_table, partition_no ORDER BY record_offset)
)
GROUP BY source_table, partition_no
