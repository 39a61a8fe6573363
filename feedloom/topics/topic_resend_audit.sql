-- uses: topics.json_records
SELECT source_table, to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
    count(*) AS record_count, count(*) FILTER (copy_no > 1) AS resent_count
FROM (
    SELECT *, row_number() OVER copies AS copy_no
    FROM json_records
    WHERE octet_length(payload) > 0
    WINDOW copies AS (PARTITION BY source_table, record_key, payload ORDER BY arrived_at)
)
GROUP BY ALL
