"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept here survives the loss of any executor. It is removed when the step that made it
lets go of it, and at the latest when the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.folders import OwnedFolder
from feedloom.session import session_defaults

# Defaults applied while materializing a table, unless already set on the session.
STEP_SETTINGS = {
    # A materialized table's shuffle files are never reread, so delete them without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches use off-heap memory in both the JVM and Python, and long strings inflate them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the warehouse folder, which is also shared."""
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def create_owned_work_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create a shared folder that is deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_root(spark), purpose)
    folder.discard_on_exit()
    return folder


def create_work_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application exits, and return its path."""
    return create_owned_work_folder(spark, purpose).path


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the shared folder.

    Downstream steps benefit from column pruning and are planned with the table's actual size.
    """
    return _materialize(df, create_work_folder(df.sparkSession, purpose))


class ScratchTables:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, OwnedFolder]] = []

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.keep_only()

    def store(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like ``materialize``, but the table is deleted when the context exits."""
        folder = create_owned_work_folder(df.sparkSession, purpose)
        table = _materialize(df, folder.path)
        self._tables.append((table, folder))
        return table

    def hand_over(self, table: DataFrame) -> DataFrame:
        """Stop tracking a table so it outlives the context, as if created by ``materialize``."""
        self._tables = [entry for entry in self._tables if entry[0] is not table]
        return table

    def keep_only(self, *retained: DataFrame) -> None:
        """Delete all tracked tables except ``retained``, e.g. after each iteration of a loop."""
        retained_ids = {id(table) for table in retained}
        for table, folder in self._tables:
            if id(table) not in retained_ids:
                folder.discard()
        self._tables = [entry for entry in self._tables if id(entry[0]) in retained_ids]


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with session_defaults(spark, STEP_SETTINGS):
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
