"""Run identifiers for the daily job."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

EXECUTION_ID_FORMAT = "%Y%m%d_%H%M%S"


@dataclass(frozen=True)
class Run:
    """A job run, identified by its scheduled time so that retries write to the same paths."""

    time: datetime

    @classmethod
    def from_id(cls, execution_id: str) -> Self:
        """Parse an execution ID. Non-timestamps raise ValueError, which keeps IDs path-safe."""
        return cls(datetime.strptime(execution_id, EXECUTION_ID_FORMAT))

    @property
    def execution_id(self) -> str:
        return self.time.strftime(EXECUTION_ID_FORMAT)

    @property
    def timestamp(self) -> str:
        return self.time.isoformat(timespec="seconds")
