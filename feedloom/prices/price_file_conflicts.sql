-- uses: prices.price_wide_to_long
SELECT price_date, symbol, last(price ORDER BY file_id, line_no) AS last_price,
    min(price) AS low_price, max(price) AS high_price,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count
FROM price_wide_to_long
GROUP BY ALL
HAVING count(DISTINCT price) > 1
