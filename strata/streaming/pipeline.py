"""Handles for multi-stage streaming jobs.

A job is a chain of stages, each one streaming query that reads the previous
stage's table as a stream and writes its own table, with its own checkpoint.
Stages meet only through storage, so any stage can be stopped and restarted on
its checkpoint without loss or repeat.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..sources.sinks import Trigger, read_replaced


@dataclass
class Layout:
    """Where a job keeps its tables and checkpoints: ``root/<table>`` and
    ``root/_checkpoints/<stage>``."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"


@dataclass
class Stage:
    """One streaming query of a job: ``start(trigger)`` returns its handle."""

    name: str
    start: Callable[[Trigger], StreamingQuery]


@dataclass
class StreamJob:
    """A chain of stages and the handles of those running."""

    spark: SparkSession
    layout: Layout
    stages: list[Stage]
    handles: dict[str, StreamingQuery] = field(default_factory=dict)

    def start(self, trigger: Trigger | None = None) -> "StreamJob":
        """Start every stage at once (continuous operation)."""
        trigger = trigger or Trigger(available_now=False, interval="10 seconds")
        for stage in self.stages:
            self.handles[stage.name] = stage.start(trigger)
        return self

    def drain(self, timeout: float | None = None) -> "StreamJob":
        """Process everything available, stage after stage, then stop.

        Each stage runs with ``availableNow`` and finishes before the next one
        starts, so downstream stages see all upstream output.
        """
        for stage in self.stages:
            query = stage.start(Trigger(available_now=True))
            self.handles[stage.name] = query
            query.awaitTermination(timeout)
            error = query.exception()
            if error is not None:
                raise error
        return self

    def run_stage(self, name: str, trigger: Trigger | None = None) -> StreamingQuery:
        """Start (or restart, on its checkpoint) a single stage."""
        stage = next(s for s in self.stages if s.name == name)
        self.handles[name] = stage.start(trigger or Trigger(available_now=True))
        return self.handles[name]

    @property
    def is_active(self) -> dict[str, bool]:
        return {name: q.isActive for name, q in self.handles.items()}

    def stop(self, name: str | None = None) -> None:
        """Stop one stage, or all of them."""
        for stage_name, query in self.handles.items():
            if name is None or stage_name == name:
                query.stop()

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return read_replaced(self.spark, self.layout.table(name), schema)
