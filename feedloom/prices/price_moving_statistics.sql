-- uses: prices.daily_closes
SELECT *,
    if(count(*) OVER recent = 20, avg(close_price) OVER recent, NULL) AS moving_avg,
    if(count(simple_return) OVER recent = 20, stddev_samp(simple_return) OVER recent, NULL)
        AS volatility
FROM (
    SELECT *,
        close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY close_date) - 1
            AS simple_return
    FROM daily_closes
)
WINDOW recent AS (PARTITION BY symbol ORDER BY close_date ROWS 19 PRECEDING)
