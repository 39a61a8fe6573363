-- uses: prices.current_prices
SELECT symbol, price_date, if(source.changes IS NULL, target.price, source.price) AS price,
    coalesce(source.changes, 0) AS changes,
    CASE WHEN source.changes IS NULL THEN 'kept' WHEN price_id IS NULL THEN 'inserted'
        ELSE 'replaced' END
        AS action
FROM (
    FROM stock_prices QUALIFY price_id = max(price_id) OVER (PARTITION BY symbol, price_date)
) AS target
FULL JOIN current_prices AS source USING (symbol, price_date)
