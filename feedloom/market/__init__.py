"""Order feed: decoding, windowed aggregates, order-flow reports and matching."""
