-- Each decoded order once per sliding window, with its source's final watermark.
-- uses: market.decoded_orders
SELECT *, if(isfinite(bid_price), bid_price, NULL) AS price,
    max(epoch_seconds) OVER (PARTITION BY source_table) - 300 AS watermark,
    epoch_seconds // 300 * 300 - unnest([0, 300, 600]) AS start
FROM decoded_orders
WHERE epoch_seconds BETWEEN 0 AND 7258118399
