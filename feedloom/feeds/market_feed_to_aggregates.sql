-- uses: market.closed_order_windows
SELECT * EXCLUDE (source_table) FROM closed_order_windows WHERE source_table = 'market-orders'
