"""Event-time tracking for a stream, persisted across batches and restarts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from boardwatch.folders import AtomicFolder
from boardwatch.sinks.tables import VersionedStore


class EventTimeClock:
    """Tracks the latest send time a job has seen. Unlike a watermark, it never drops late data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._readings = VersionedStore(spark, path)

    def has(self, batch_id: int) -> bool:
        return self._readings.has(batch_id)

    def now(self) -> datetime | None:
        path = self._readings.latest()
        iso_time = path and AtomicFolder(self._spark, path).read_text("time")
        return datetime.fromisoformat(iso_time) if iso_time else None

    def advance(self, batch_id: int, batch_max_time: datetime | None) -> None:
        """Record a batch's maximum event time. Call this last, as it marks the batch as applied."""
        max_time = max(filter(None, [self.now(), batch_max_time]), default=None)
        iso_time = max_time.isoformat() if max_time else ""
        self._readings.add(
            lambda path: AtomicFolder(self._spark, path).write_text("time", iso_time),
            batch_id,
        )
