-- uses: prices.valid_prices
SELECT * EXCLUDE (arrived_at) FROM valid_prices WHERE partition_no IN (0, 1)
