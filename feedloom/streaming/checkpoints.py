"""Read-only inspection of a stopped streaming aggregation's checkpoint."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.folders import Folder
from feedloom.sources.tables import create_empty_df
from feedloom.streaming.jobs import Stream


def read_state(
    spark: SparkSession, config: Stream, key_ddl: str, value_ddl: str
) -> DataFrame:
    """Return each group's state and the ``watermark_time`` as of the last committed batch.

    ``key_ddl`` and ``value_ddl`` are the schemas of the grouping columns and aggregation buffers,
    matched by position. State partitions are read in parallel.
    """
    batch_ids = Folder(spark, f"{config.folder}/commits").numbers()
    if not batch_ids:
        return create_empty_df(
            spark, f"{key_ddl}, {value_ddl}, watermark_time timestamp"
        )
    # A commit file contains a format version line followed by a line of JSON.
    commit = spark.read.text(
        f"{config.folder}/commits/{batch_ids[-1]}", wholetext=True
    ).first()
    watermark_ms = json.loads(commit.value.splitlines()[1])["nextBatchWatermarkMs"]
    state_df = (
        spark.read.format("statestore")
        .option("batchId", batch_ids[-1])
        .load(config.folder)
    )
    typed_df = state_df.select(
        F.col("key").cast(StructType.fromDDL(key_ddl)),
        F.col("value").cast(StructType.fromDDL(value_ddl)),
    )
    return typed_df.selectExpr(
        "key.*", "value.*", f"timestamp_millis({watermark_ms}) AS watermark_time"
    )
