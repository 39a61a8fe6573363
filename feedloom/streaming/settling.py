"""Order-dependent stream processing, with state stored as a table next to the checkpoint.

Spark's per-key stateful operators send all rows for a key to one task. Here each micro-batch runs
as a regular batch job instead, so it can aggregate, repartition and salt. The state passed to the
next batch holds only the rows the watermark has not passed, plus any final rows the logic retains.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.folders import Folder, OwnedFolder
from feedloom.sinks.files import draft_in, write_batch
from feedloom.streaming.jobs import Job, Stream, batch_name

_WATERMARK = "_watermark_"


@dataclass
class MicroBatch:
    """A micro-batch that finalizes event times before ``watermark`` (in epoch seconds).

    ``rows`` is the union of the new rows and ``carried``, the previous batch's state.
    ``carried`` is None for the first batch.
    """

    rows: DataFrame
    carried: DataFrame | None
    watermark: int
    _cached: list[DataFrame] = field(default_factory=list, init=False)

    @property
    def final(self) -> DataFrame:
        """Rows before the watermark, whose order can no longer be changed by new arrivals."""
        return self.rows.filter(F.col("epoch_seconds") < self.watermark)

    @cached_property
    def pending(self) -> DataFrame:
        """Rows at or after the watermark. Their order may still change, so all stay in state."""
        return self.reuse(self.rows.filter(F.col("epoch_seconds") >= self.watermark))

    def reuse(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the micro-batch completes."""
        self._cached.append(df.persist())
        return df

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def start_watermark_finalization(
    events: DataFrame,
    finalize: Callable[[MicroBatch], DataFrame],
    config: Stream,
    delay_seconds: int,
) -> Job:
    """Call ``finalize`` on each micro-batch, using ``epoch_seconds`` as the event time.

    ``finalize`` must write its results idempotently and return the final rows to retain in state.
    Each batch is read from the source once. Two tables are written to the checkpoint folder:
    ``late`` holds events that arrived behind the watermark, and ``carried`` holds state snapshots.
    A run retains only the last two of the snapshots it wrote.
    """
    state_path = f"{config.folder}/carried"
    late_path = f"{config.folder}/late"
    event_time = F.col("epoch_seconds")
    snapshots: deque[OwnedFolder] = deque()

    def prepare_batch(batch: DataFrame, batch_id: int) -> MicroBatch:
        watermark = (batch.agg(F.max(event_time)).first()[0] or 0) - delay_seconds
        if batch_id == 0:
            return MicroBatch(batch, None, watermark)
        prev_snapshot = Folder(batch.sparkSession, f"{state_path}/batch={batch_id - 1}")
        state = batch.sparkSession.read.schema(batch.schema).parquet(prev_snapshot.path)
        (prev_watermark,) = prev_snapshot.numbers(_WATERMARK)
        write_batch(
            batch.filter(event_time < prev_watermark),
            late_path,
            batch_name(batch, batch_id),
        )
        on_time = batch.filter(event_time >= prev_watermark)
        return MicroBatch(
            on_time.unionByName(state), state, max(watermark, prev_watermark)
        )

    def save_state(df: DataFrame, watermark: int, batch_id: int) -> None:
        spark = df.sparkSession
        target = Folder(spark, f"{state_path}/batch={batch_id}")
        if target.exists():
            return
        with draft_in(spark, state_path) as staging:
            df.write.mode("append").parquet(staging.path)
            Folder(spark, f"{staging.path}/{_WATERMARK}{watermark}").create()
            staging.publish_as(target)
        snapshots.append(staging)
        # A retry of this batch needs the previous snapshot; earlier batches are never retried.
        if len(snapshots) > 2:
            snapshots.popleft().withdraw()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            cleanup.callback(batch.persist().unpersist)
            current = prepare_batch(batch, batch_id)
            cleanup.callback(current.release)
            save_state(
                current.pending.unionByName(finalize(current)),
                current.watermark,
                batch_id,
            )

    return config.for_each_batch(events, process_batch)
