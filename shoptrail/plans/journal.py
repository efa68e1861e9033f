"""A durable log of completed steps, used to resume interrupted jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.sources.tables import JOURNAL
from shoptrail.sources.warehouse import Warehouse


class Journal:
    """Tracks one job's completed steps. A step is recorded only after its writes have finished."""

    def __init__(self, warehouse: Warehouse, job: str):
        self._warehouse = warehouse
        self._job = job

    def __contains__(self, step: str) -> bool:
        return bool(self.finished(F.col("step") == step))

    def finished(self, condition: Column) -> set[str]:
        """Return completed steps matching a condition on `step`. Other partitions are pruned."""
        entries = self._warehouse.read(JOURNAL).filter(
            (F.col("job") == self._job) & condition
        )
        return {entry.step for entry in entries.collect()}

    def record(self, step: str) -> None:
        """Mark `step` as completed.

        Each entry has its own partition, so jobs that share the table never have write conflicts.
        """
        entry = self._warehouse.one_row(
            job=self._job, step=step, finished_at=F.current_timestamp()
        )
        self._warehouse.overwrite(JOURNAL, entry)
