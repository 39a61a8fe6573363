WITH RECURSIVE passes AS (
    SELECT sensor_uuid, list(radiation_level) AS kept, count(*) AS total, 0 AS number
    FROM sensor_readings
    WHERE isfinite(radiation_level)
    GROUP BY sensor_uuid
    UNION ALL
    SELECT sensor_uuid, [level FOR level IN kept IF abs(level - mean) <= reach] AS rest, total,
        number + 1
    FROM (SELECT *, list_avg(kept) AS mean,
        3 * list_stddev_samp(kept) + 0.000001 AS reach FROM passes)
    WHERE len(kept) > 1 AND len(rest) < len(kept)
)
SELECT sensor_uuid, list_avg(kept) AS baseline, list_stddev_samp(kept) AS deviation,
    len(kept) AS kept_count, total - len(kept) AS discarded_count, number AS rounds
FROM passes
QUALIFY number = max(number) OVER (PARTITION BY sensor_uuid)
