"""The price wire format: ``{"date":"2024-11-01","symbol":"AAPL","price":202.5}``.

The date is text and is never parsed. A record is keyed by its symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.operators import validation
from feedloom.operators.formats import NUMBER, TEXT, MessageField, MessageFormat
from feedloom.operators.validation import OnError
from feedloom.topics.routing import Routing

MESSAGE_FORMAT = MessageFormat(
    [
        MessageField("date", TEXT, alias="price_date"),
        MessageField("symbol", TEXT),
        MessageField("price", NUMBER),
    ]
)

# The symbol columns in a wide-format price file, and the partitions they are published to.
FILE_SYMBOLS = ("AAPL", "MSFT")
PRICE_ROUTING = Routing({"AAPL": 0}, partitions=2)
PRICE_PARTITIONS = (0, 1)


def validate_prices(records: DataFrame) -> DataFrame:
    """Add ``price_date``, ``symbol`` and ``price``, or a rejection ``reason`` if invalid."""
    return validation.validate_messages(records, MESSAGE_FORMAT)


def decode_prices(records: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Decode records into typed columns, skipping or failing on invalid ones per ``on_error``."""
    return validation.filter_valid_records(records, MESSAGE_FORMAT, on_error)


def get_rejected_prices(records: DataFrame) -> DataFrame:
    """Return the raw invalid records with their ``reason`` and the failing ``field_name``."""
    return validation.invalid_records(records, MESSAGE_FORMAT)


def encode_price_payload() -> Column:
    """Serialize ``price_date``, ``symbol`` and ``price`` as a JSON payload column."""
    return F.expr("to_json(struct(price_date AS date, symbol, price))")
