"""Assign records to topic partitions by key."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Routing:
    """Route ``pinned`` keys to dedicated partitions; hash other keys and nulls across the rest."""

    pinned: Mapping[str, int]
    partitions: int

    def __post_init__(self) -> None:
        if not all(0 <= index < self.partitions for index in self.pinned.values()):
            raise ValueError(
                f"pinned partitions must lie between 0 and {self.partitions - 1}"
            )
        if not self.shared:
            raise ValueError("one partition at least must be left for the other keys")

    @property
    def shared(self) -> list[int]:
        return sorted(set(range(self.partitions)) - set(self.pinned.values()))

    def partition_of(self, key: Column) -> Column:
        """Return the partition for a string or binary key, compared as bytes (case-sensitive)."""
        key = key.cast("binary")
        hashed = F.lit(self.shared)[F.pmod(F.xxhash64(key), F.lit(len(self.shared)))]
        pinned = (
            F.when(key == key_str.encode(), index)
            for key_str, index in self.pinned.items()
        )
        return F.coalesce(*pinned, hashed)
