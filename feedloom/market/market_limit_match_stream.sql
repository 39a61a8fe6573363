-- uses: market.timed_orders
WITH used AS (FROM timed_orders WHERE symbol IS NOT NULL AND price IS NOT NULL)
SELECT this.order_id, this.symbol, this.event_time, this.bid_price,
    other.order_id AS limit_order_id, other.bid_price AS limit_price,
    this.epoch_seconds - other.epoch_seconds AS age_seconds
FROM used AS this
LEFT JOIN (FROM used WHERE trade_type = 'limit') AS other
    ON other.symbol = this.symbol
    AND other.epoch_seconds BETWEEN this.epoch_seconds - 300 AND this.epoch_seconds
WHERE this.trade_type = 'market'
    AND this.epoch_seconds < (SELECT max(epoch_seconds) - 300 FROM used)
QUALIFY row_number() OVER (
    PARTITION BY this.order_id ORDER BY other.epoch_seconds DESC, other.order_id DESC) = 1
