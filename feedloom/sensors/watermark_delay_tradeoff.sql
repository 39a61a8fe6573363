-- uses: sensors.batched_readings
SELECT delay_minutes, count(*) FILTER (lost = 0) AS kept_readings,
    count(*) FILTER (lost IN (1, 2)) AS partly_lost, count(*) FILTER (lost = 3) AS wholly_lost,
    sum(lost) / (3 * count(lost)) AS lost_share
FROM (
    SELECT delay_minutes,
        len([ending FOR ending IN window_ends IF ending <= seen - 60 * delay_minutes]) AS lost
    FROM (SELECT unnest([0, 1, 5, 15, 60, 360]) AS delay_minutes)
    LEFT JOIN batched_readings ON true
)
GROUP BY ALL
