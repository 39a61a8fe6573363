-- uses: sensors.sensor_members
SELECT partition_no, record_offset,
    CASE
        WHEN coalesce(octet_length(payload), 0) = 0 THEN 'no_payload'
        WHEN message IS NULL THEN 'not_object'
        ELSE ['missing_field', 'wrong_kind', 'bad_number', 'bad_timestamp'][first_fault[1]]
    END AS reason,
    CASE WHEN message IS NOT NULL THEN members[first_fault[2]].name END AS field_name,
    payload
FROM sensor_members
WHERE source_table = 'sensor_topic' AND first_fault IS NOT NULL
