"""Job options for output locations, streaming sources, triggers and connections."""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import SparkSession

from boardwatch.session import new_scratch_dir


def _option(help_text: str, value_type: type = str):
    """Declare an optional field. The CLI generates a flag from its metadata."""
    return field(default=None, metadata={"help": help_text, "type": value_type})


@dataclass(frozen=True)
class RunOptions:
    """Options for jobs that write output. The defaults give one full run in a new directory.

    All options except `target` apply only to streaming jobs.
    """

    target: str | None = _option(
        "folder for the job's tables; give it again to resume or refresh"
    )
    checkpoint: str | None = _option(
        "folder for the progress (default: TARGET/_checkpoint)"
    )
    source: str | None = _option(
        "Parquet file or folder to stream in place of the first table"
    )
    landing: str | None = _option(
        "folder of raw text files with the feed, exports and intake"
    )
    topics: str | None = _option("folder in which the router keeps the topics")
    connections: str | None = _option(
        "JSON file with the options for Kafka and a search cluster"
    )
    start: str | None = _option(
        "where a new consumer begins: 'earliest', 'latest' or a time"
    )
    files_per_batch: int | None = _option("most source files in one micro-batch", int)
    every: str | None = _option(
        "keep running with this trigger interval, such as '30 seconds'"
    )

    def folder(self, spark: SparkSession) -> str:
        """Return the target, or a new scratch directory on shared storage if it is not set."""
        return self.target or new_scratch_dir(spark, "run")

    def resolved(self, spark: SparkSession) -> RunOptions:
        """Return a copy with defaults applied to the target and checkpoint paths."""
        target = self.folder(spark)
        return replace(
            self, target=target, checkpoint=self.checkpoint or f"{target}/_checkpoint"
        )

    def for_stage(self, stage_name: str) -> RunOptions:
        """Scope already resolved options to the subdirectories of one pipeline stage."""
        return replace(
            self,
            target=f"{self.target}/{stage_name}",
            checkpoint=f"{self.checkpoint}/{stage_name}",
        )


@dataclass(frozen=True)
class Connections:
    """Settings from the `connections` file. Unconfigured services fall back to directories.

    Attributes:
        kafka: Options for Spark's Kafka connector, such as `kafka.bootstrap.servers`.
        search: Options for the Elasticsearch connector, such as `es.nodes`.
        indices: Index name overrides for `ended_docs` and `live_docs` on the search cluster.
    """

    kafka: dict[str, str] = field(default_factory=dict)
    search: dict[str, str] = field(default_factory=dict)
    indices: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, options: RunOptions) -> Connections:
        if options.connections is None:
            return cls()
        return cls(**json.loads(Path(options.connections).read_text(encoding="utf-8")))
