-- uses: market.timed_orders, prices.daily_closes
SELECT order_id, bids.symbol, bid_price, close_date, close_price,
    bid_price / close_price AS price_ratio, price_ratio NOT BETWEEN 0.9 AND 1.1 AS off_band
FROM (
    SELECT *, timezone('UTC', event_time)::DATE AS order_date
    FROM timed_orders
    WHERE symbol IS NOT NULL AND price IS NOT NULL
) AS bids
ASOF LEFT JOIN daily_closes ON bids.symbol = daily_closes.symbol AND order_date > close_date
