-- uses: prices.valid_prices
SELECT symbol, price_date, last(price ORDER BY arrived_at, partition_no, record_offset) AS price,
    count(*) AS changes
FROM valid_prices
WHERE partition_no IN (0, 1)
GROUP BY ALL
