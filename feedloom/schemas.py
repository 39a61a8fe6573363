"""Input table schemas, declared explicitly to avoid a schema inference pass over the data."""

# A broker record, identified by partition and offset. Key and payload are UTF-8 encoded text.
BROKER_RECORD = (
    "record_offset bigint, partition_no int, topic string, record_key binary, payload binary, "
    "arrived_at timestamp, timestamp_type int"
)

# One row per line of a text file; line numbers start at 1 in each file.
FILE_LINE = "file_id bigint, line_no bigint, line_text string"

# A push feed message; kind is 'message', 'status' or 'presence'.
FEED_MESSAGE = "message_id bigint, channel string, kind string, body string, published_at timestamp"

SENSOR_LINE = "line_id bigint, line_text string, arrived_at timestamp"

SENSOR_READING = (
    "reading_id bigint, sensor_uuid string, photosensor double, radiation_level double, "
    "humidity double, ambient_temperature double, epoch_seconds bigint, arrived_at timestamp"
)

MARKET_ORDER = (
    "order_id bigint, symbol string, trade_type string, bid_price double, order_quantity bigint, "
    "epoch_seconds bigint, arrived_at timestamp"
)

# Daily closing prices; price_id increases with load order.
STOCK_PRICE = "price_id bigint, price_date string, symbol string, price double"

# An exported write log of the keyed sensor table; batch_id increases with write order.
SENSOR_WRITE = (
    "sensor_uuid string, start_time timestamp, end_time timestamp, temp_avg decimal(18,6), "
    "humidity_avg decimal(18,6), max_radiation_level int, batch_id bigint"
)

# Tables of undecoded messages and lines.
RAW_TABLES = {
    "feed_messages": FEED_MESSAGE,
    "sensor_topic": BROKER_RECORD,
    "market_topic": BROKER_RECORD,
    "price_topic": BROKER_RECORD,
    "sensor_lines": SENSOR_LINE,
    "price_lines": FILE_LINE,
    "bank_lines": FILE_LINE,
}

TABLES = RAW_TABLES | {
    "sensor_readings": SENSOR_READING,
    "market_orders": MARKET_ORDER,
    "stock_prices": STOCK_PRICE,
    "prior_writes": SENSOR_WRITE,
}

SENSOR_TOPIC = "iot-sensor"
MARKET_TOPIC = "market-orders"
PRICE_TOPIC = "stock-prices"
