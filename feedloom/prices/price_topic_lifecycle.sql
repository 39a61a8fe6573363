-- uses: prices.price_wide_to_long
SELECT if(symbol = 'AAPL', 0, 1) AS partition_no,
    row_number() OVER in_order - 1 AS record_offset,
    symbol AS record_key, symbol, price_date, price, run_no,
    lead(symbol) OVER in_order IS NULL AS kept
FROM (SELECT *, unnest([1, 2]) AS run_no FROM price_wide_to_long)
WINDOW in_order AS (PARTITION BY symbol ORDER BY run_no, file_id, line_no)
