"""Start named, checkpointed streaming queries and manage them together as a job."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedloom.session import session_defaults
from feedloom.sinks.keyed import KeyedSink

DEFAULT_TRIGGER = "3 minutes"

# Trigger interval that selects availableNow: process all available input, then stop.
UNTIL_DRAINED = None

# Trigger interval that processes new input as soon as it arrives.
ZERO_INTERVAL_TRIGGER = "0 seconds"

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Defaults applied at query start, unless already set on the session.
STREAM_SETTINGS = {
    STATE_STORE: ROCKSDB_STATE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, all rows of a hot key would be shuffled to one task before sessions merge.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


@dataclass(frozen=True)
class Job:
    """A job's streaming queries and the row counts it has reported so far.

    When used as a context manager, it stops the queries on exit.
    """

    queries: Sequence[StreamingQuery]
    counts: Counter[str] = field(default_factory=Counter)

    def __enter__(self) -> Job:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def then(self, start_job: Callable[[], Job]) -> Job:
        """Start another job and return the two combined. If it fails to start, stop this job."""
        try:
            return Job([*self.queries, *start_job().queries], self.counts)
        except BaseException:
            self.stop()
            raise

    def wait(
        self,
        callback: Callable[[], None] | None = None,
        interval_seconds: float = 60,
        stop_when: Callable[[Job], bool] | None = None,
    ) -> Job:
        """Block until all queries terminate, or stop them as soon as ``stop_when`` returns True.

        If a query fails, the others are stopped and its exception is raised.
        """
        running, last_callback_time = list(self.queries), time.monotonic()
        with self:
            while running := [
                query for query in running if not query.awaitTermination(0.1)
            ]:
                if stop_when and stop_when(self):
                    break
                if (
                    callback
                    and time.monotonic() - last_callback_time >= interval_seconds
                ):
                    callback()
                    last_callback_time = time.monotonic()
        return self

    def catch_up(self) -> None:
        """Block until all available input is processed, leaving the queries running."""
        for query in self.queries:
            # The first call may return after a source poll that began before the latest data came.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. An interrupted batch is reprocessed on the next run."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Stream:
    """A streaming query's name, checkpoint location and trigger interval."""

    name: str
    checkpoint: str
    trigger_interval: str | None = DEFAULT_TRIGGER

    def __post_init__(self) -> None:
        if not self.checkpoint:
            raise ValueError(f"{self.name} needs a checkpoint folder")

    @property
    def folder(self) -> str:
        """The query's checkpoint subdirectory, which lets a job's queries share one root."""
        return f"{self.checkpoint}/{self.name}"

    def into_table(self, df: DataFrame, sink: KeyedSink, mode: str = "append") -> Job:
        """Upsert each micro-batch: finalized groups in append mode, changed ones in update mode."""
        return self.for_each_batch(df, lambda batch_df, _: sink.upsert(batch_df), mode)

    def into_files(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> Job:
        """Append the stream to a Parquet table with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", path)
        return self._start(df, writer.partitionBy(*partition_by))

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> Job:
        """Call ``handler`` with each micro-batch and its ID. A failure may replay a batch."""
        return self._start(df, df.writeStream.outputMode(mode).foreachBatch(handler))

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> Job:
        spark = df.sparkSession
        if self.trigger_interval is UNTIL_DRAINED:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=self.trigger_interval)
        with session_defaults(spark, STREAM_SETTINGS):
            return Job(
                [writer.queryName(self.name).start(checkpointLocation=self.folder)]
            )


def batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across retries and unique across checkpoints."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if not query_id:
        raise RuntimeError(
            "batch names exist only inside the batch function of a running query"
        )
    return f"{query_id}-{batch_id}"
