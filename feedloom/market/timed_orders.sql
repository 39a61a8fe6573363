-- The archived orders with an event time; price is the bid if that is finite.
SELECT *, if(isfinite(bid_price), bid_price, NULL) AS price,
    to_timestamp(epoch_seconds) AS event_time
FROM market_orders
WHERE epoch_seconds BETWEEN 0 AND 7258118399
