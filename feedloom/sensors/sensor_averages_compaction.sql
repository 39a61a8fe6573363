SELECT *, count(*) OVER by_key AS versions
FROM (SELECT DISTINCT * FROM prior_writes)
WINDOW by_key AS (PARTITION BY sensor_uuid, start_time, end_time)
QUALIFY batch_id = max(batch_id) OVER by_key
