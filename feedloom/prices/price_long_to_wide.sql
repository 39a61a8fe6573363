-- uses: prices.current_prices
SELECT price_date, max(price) FILTER (symbol = 'AAPL') AS aapl_price,
    max(price) FILTER (symbol = 'MSFT') AS msft_price, sum(changes)::BIGINT AS record_count
FROM current_prices
WHERE symbol IN ('AAPL', 'MSFT')
GROUP BY ALL
