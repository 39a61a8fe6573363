SELECT symbol, try_cast(price_date AS DATE) AS close_date, arg_max(price, price_id) AS close_price
FROM stock_prices
WHERE isfinite(price) AND price > 0
    AND regexp_full_match(price_date, '\d{4}-\d{2}-\d{2}') AND close_date IS NOT NULL
GROUP BY ALL
