"""Output metrics for batch jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Receipt:
    """Counts of records written to ``target`` and of rejected input rows."""

    target: str
    written: int
    refused: int

    def logged(self) -> Receipt:
        log.info("%s: %d written, %d refused", self.target, self.written, self.refused)
        return self
