-- uses: topics.json_records
SELECT source_table, slot_start, sum(records)::BIGINT AS record_count,
    sum(bytes)::BIGINT AS payload_bytes,
    count(*) AS active_partitions,
    first(partition_no ORDER BY records DESC, partition_no) AS busiest_partition,
    max(records) AS busiest_records
FROM (
    SELECT source_table, to_timestamp(floor(epoch(arrived_at) / 180) * 180) AS slot_start,
        partition_no,
        count(*) AS records, sum(coalesce(octet_length(payload), 0)) AS bytes
    FROM json_records
    GROUP BY ALL
)
GROUP BY ALL
