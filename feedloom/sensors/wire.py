"""The sensor wire format: a JSON object with an ID, four quoted measures and epoch seconds.

    {"sensor_uuid":"probe-1","photosensor":"812.5","radiation_level":"201.0",
     "humidity":"64.25","ambient_temperature":"21.5","timestamp":1730548800}

The functions take records with a ``payload`` column, preserve their other columns, and support
both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.numbers import format_shortest_decimal
from feedloom.functions.staging import with_computed
from feedloom.operators import validation
from feedloom.operators.formats import (
    EPOCH_SECONDS,
    QUOTED_NUMBER,
    TEXT,
    MessageField,
    MessageFormat,
)
from feedloom.operators.validation import OnError
from feedloom.operators.windows import with_event_time

MEASURES = ("photosensor", "radiation_level", "humidity", "ambient_temperature")
FIELDS = ("sensor_uuid", *MEASURES, "epoch_seconds")

MESSAGE_FORMAT = MessageFormat(
    members=[
        MessageField("sensor_uuid", TEXT),
        *(MessageField(measure, QUOTED_NUMBER) for measure in MEASURES),
        MessageField("timestamp", EPOCH_SECONDS, alias="epoch_seconds"),
    ],
    # The sensors themselves send their ID after the measures.
    usual_orders=[(*MEASURES, "sensor_uuid", "timestamp")],
)


def validate_readings(records: DataFrame, fix_quoting: bool = False) -> DataFrame:
    """Add typed fields and ``event_time``, or the rejection reason and field for invalid records."""
    return with_event_time(
        validation.validate_messages(records, MESSAGE_FORMAT, fix_quoting)
    )


def decode_readings(records: DataFrame, on_error: OnError = "skip") -> DataFrame:
    """Decode valid records into typed fields. Invalid records are skipped or fail the query."""
    return with_event_time(
        validation.filter_valid_records(records, MESSAGE_FORMAT, on_error)
    )


def get_rejected_readings(records: DataFrame) -> DataFrame:
    """Return the original invalid records with a ``reason`` and the failing ``field_name``."""
    return validation.invalid_records(records, MESSAGE_FORMAT)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize complete typed readings into a JSON ``payload`` column that round-trips exactly."""
    message = F.struct(
        "sensor_uuid",
        *(
            format_shortest_decimal(F.col(measure)).alias(measure)
            for measure in MEASURES
        ),
        F.col("epoch_seconds").alias("timestamp"),
    )
    with_message = with_computed(readings, _message=message)
    return with_message.withColumn("payload", F.to_json("_message")).drop("_message")
