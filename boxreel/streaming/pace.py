"""Trigger and rate limit settings for streaming jobs."""

import math
from dataclasses import dataclass


@dataclass(frozen=True)
class Pace:
    """Trigger mode and micro-batch size for a streaming query.

    By default the job processes the available files and stops; rerun it to pick up new files.
    With an ``interval`` such as ``"1 minute"`` it keeps running. Each micro-batch reads about
    ``batch_bytes``, or less if the backlog would otherwise yield fewer than ``backlog_batches`` batches.
    """

    backlog_batches: int = 3
    batch_bytes: int = 8 << 30
    interval: str | None = None

    def bytes_per_batch(self, backlog_bytes: int) -> int:
        target_bytes = math.ceil(backlog_bytes / self.backlog_batches) or 1
        return (
            self.batch_bytes if self.interval else min(self.batch_bytes, target_bytes)
        )

    def source_options(
        self, backlog_bytes: int = 0, files: int | None = None
    ) -> dict[str, str]:
        max_bytes = self.bytes_per_batch(backlog_bytes)
        rate_limit = (
            {"maxFilesPerTrigger": str(files)}
            if files
            else {"maxBytesPerTrigger": str(max_bytes)}
        )
        # The default maxFileAge would skip late-arriving files with timestamps more than a week old.
        return {**rate_limit, "maxFileAge": "36500d"}

    def trigger(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
