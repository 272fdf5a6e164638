"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolith.session import materialize, run_dir


class Workspace:
    """One run's folder below the shared folder, holding its intermediate tables.

    Saving a step cuts its lineage at files that every executor can read, so a
    lost executor costs a re-read and not a rerun of the steps before it.
    """

    def __init__(self, spark, job: str):
        self.path = run_dir(spark, job)
        self._saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the next table of this run and return the stored copy."""
        self._saved += 1
        return materialize(df, f"{self.path}/{self._saved:03d}")
