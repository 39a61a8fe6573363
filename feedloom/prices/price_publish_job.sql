-- uses: prices.price_wide_to_long
SELECT file_id, line_no, 'stock-prices' AS topic, symbol AS record_key,
    if(symbol = 'AAPL', 0, 1) AS partition_no, price_date, price,
    json_object('date', price_date, 'symbol', symbol, 'price', price)::VARCHAR AS payload
FROM price_wide_to_long
