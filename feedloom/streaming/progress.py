"""Persist progress metrics for each micro-batch of a streaming job."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedloom.sinks.keyed import KeyedSink, Layout
from feedloom.streaming.jobs import Job

STREAM_PROGRESS = Layout(
    "stream_progress",
    key={"stream_name": "string", "run_id": "string", "batch_id": "bigint"},
    values={
        "started_at": "timestamp",
        "input_rows": "bigint",
        "input_rows_per_second": "double",
        "processed_rows_per_second": "double",
        "duration_ms": "bigint",
        "backlog_records": "bigint",
        "watermark_time": "timestamp",
        "state_rows": "bigint",
        "state_bytes": "bigint",
        "late_rows_dropped": "bigint",
        "failed_writes": "int",
        "error": "string",
    },
)


@dataclass
class FailureCountingSink:
    """A sink wrapper that counts failed writes in ``failures``.

    The input is materialized first, so that read or decode errors, which would otherwise surface
    during the write, are not counted.
    """

    sink: KeyedSink
    failures: int = 0

    def upsert(self, df: DataFrame) -> None:
        try:
            df.persist().count()
            self._write(df)
        finally:
            df.unpersist()

    def _write(self, df: DataFrame) -> None:
        try:
            self.sink.upsert(df)
        except Exception:
            self.failures += 1
            raise


class ProgressRecorder:
    """Persists the progress reports of a job's queries, as Spark retains only the last 100.

    ``backlog_records`` is the maximum partition lag for sources that report it, such as Kafka. For
    other sources, ``initial_backlog`` can map stream names to the record count pending at startup,
    from which processed rows are subtracted. ``sinks`` maps stream names to the sinks whose
    failures count as ``failed_writes``; any other failure is recorded only in ``error``.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: Job,
        table: KeyedSink,
        initial_backlog: Mapping[str, int] | None = None,
        sinks: Mapping[str, FailureCountingSink] | None = None,
    ) -> None:
        self._spark = spark
        self._job = job
        self._table = table
        self._waiting = Counter(initial_backlog)
        self._sinks = sinks or {}
        self._last_batch: dict[str, int] = {}

    def supervise(
        self,
        interval_seconds: float = 60,
        stop_when: Callable[[Job], bool] | None = None,
    ) -> None:
        """Record progress until the job terminates. Failures are recorded, then re-raised."""
        try:
            self._job.wait(self.record, interval_seconds, stop_when)
        finally:
            self.record()

    def record(self) -> None:
        """Write metrics for batches completed since the last call, plus any query failures."""
        rows = [row for query in self._job.queries for row in self._news(query)]
        if rows:
            columns = {
                name: [row.get(name) for row in rows]
                for name in STREAM_PROGRESS.columns
            }
            progress_df = self._spark.createDataFrame(
                pa.table(columns), STREAM_PROGRESS.schema
            )
            self._table.upsert(progress_df)

    def _news(self, query: StreamingQuery) -> list[dict]:
        rows = []
        for report in (json.loads(progress.json) for progress in query.recentProgress):
            was_idle = "addBatch" not in report["durationMs"]
            if not was_idle and report["batchId"] > self._last_batch.get(
                query.name, -1
            ):
                self._last_batch[query.name] = report["batchId"]
                rows.append(self._finished_batch(report))
        if error := query.exception():
            sink = self._sinks.get(query.name)
            rows.append(
                {
                    "batch_id": self._last_batch.get(query.name, -1) + 1,
                    "started_at": datetime.now(UTC),
                    "failed_writes": sink.failures if sink else 0,
                    "error": str(error),
                }
            )
        return [
            {"stream_name": query.name, "run_id": str(query.runId), **row}
            for row in rows
        ]

    def _finished_batch(self, report: dict) -> dict:
        state_ops = report["stateOperators"]
        watermark = report.get("eventTime", {}).get("watermark")
        return {
            "batch_id": report["batchId"],
            "started_at": datetime.fromisoformat(report["timestamp"]),
            "input_rows": report["numInputRows"],
            "input_rows_per_second": float(report.get("inputRowsPerSecond") or 0),
            "processed_rows_per_second": float(
                report.get("processedRowsPerSecond") or 0
            ),
            "duration_ms": report["durationMs"]["triggerExecution"],
            "backlog_records": self._backlog(report),
            "watermark_time": watermark and datetime.fromisoformat(watermark),
            "state_rows": sum(op["numRowsTotal"] for op in state_ops),
            "state_bytes": sum(op["memoryUsedBytes"] for op in state_ops),
            "late_rows_dropped": sum(
                op["numRowsDroppedByWatermark"] for op in state_ops
            ),
            "failed_writes": 0,
        }

    def _backlog(self, report: dict) -> int | None:
        if report["name"] in self._waiting:
            self._waiting[report["name"]] -= report["numInputRows"]
            return max(self._waiting[report["name"]], 0)
        source_metrics = (source.get("metrics", {}) for source in report["sources"])
        lags = (metrics.get("maxOffsetsBehindLatest") for metrics in source_metrics)
        return max((int(lag) for lag in lags if lag is not None), default=None)
