-- uses: prices.daily_closes
WITH falls AS (
    SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY close_date) AS peak,
        1 - close_price / peak AS drawdown
    FROM daily_closes
), troughs AS (
    FROM falls QUALIFY row_number()
        OVER (PARTITION BY symbol ORDER BY drawdown DESC, close_date) = 1
)
SELECT symbol, drawdown AS max_drawdown,
    min(days.close_date) FILTER (drawdown > 0 AND days.close_price = peak) AS peak_date,
    if(drawdown > 0, troughs.close_date, NULL) AS trough_date,
    min(days.close_date) FILTER (
        drawdown > 0 AND days.close_price >= peak AND days.close_date > troughs.close_date
    ) AS recovery_date
FROM troughs JOIN daily_closes AS days USING (symbol)
GROUP BY symbol, drawdown, troughs.close_date
