-- uses: prices.checked_price_lines
SELECT file_id, line_no, fields[1] AS price_date, unnest(['AAPL', 'MSFT']) AS symbol,
    unnest(prices) AS price
FROM checked_price_lines
WHERE reason IS NULL
