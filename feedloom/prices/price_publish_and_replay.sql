-- uses: prices.price_wide_to_long
SELECT if(symbol = 'AAPL', 0, 1) AS partition_no,
    row_number() OVER (PARTITION BY symbol ORDER BY file_id, line_no) - 1 AS record_offset,
    symbol, price_date, price
FROM price_wide_to_long
