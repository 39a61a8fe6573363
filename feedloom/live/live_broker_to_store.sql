-- uses: sensors.sensor_averages_job, market.market_order_agg_job
SELECT 'sensor_averages' AS table_name, start_time, end_time, count(*) AS stored_rows
FROM sensor_averages_job
GROUP BY ALL
UNION ALL
SELECT 'market_order_agg', start_time, end_time, count(*)
FROM market_order_agg_job
GROUP BY ALL
