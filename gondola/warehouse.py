"""Access to a warehouse: one directory holding the staging tables, the star schema and all derived tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gondola.concurrency import run_in_parallel
from gondola.schemas import DAY, FACTS, STAR_TABLES, TABLE_SCHEMAS
from gondola.sources.scratch import new_scratch_path
from gondola.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``location``, which may be on any file system that Spark can access."""

    spark: SparkSession
    location: str
    period: tuple[date, date] | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def during(self, first_day: date, last_day: date) -> Warehouse:
        """Return a reporting view that filters facts to this date range and prunes other monthly partitions."""
        return replace(self, period=(first_day, last_day))

    def table(
        self, name: str, schema: StructType | None = None, month_of: str | None = None
    ) -> Table:
        """Return the named table. Staging and star schema tables default to their declared schemas."""
        return Table(
            self.spark,
            f"{self.location}/{name}",
            schema or TABLE_SCHEMAS.get(name),
            DAY if name == FACTS else month_of,
        )

    def read(self, name: str) -> DataFrame:
        """Read a snapshot of a table; later writes do not change the DataFrame."""
        table = self.table(name)
        return (
            table.read_period(*self.period)
            if self.period and name == FACTS and table.exists()
            else table.read()
        )

    def read_star(self) -> dict[str, DataFrame]:
        """Read all seven star schema tables, facts first, so a concurrent load cannot produce orphaned facts."""
        return {
            name: self.read(name)
            for name in sorted(STAR_TABLES, key=lambda name: name != FACTS)
        }

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for records rejected from the named input."""
        return self.table(f"quarantine/{name}")

    def create_views(self) -> None:
        """Register snapshots of the staging and star schema tables as temporary views with the same names."""
        for name in sorted(TABLE_SCHEMAS, key=lambda name: name != FACTS):
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(name)

    def working_copy(self, *table_names: str) -> Warehouse:
        """Shallow-clone the given tables (by default the star schema) into a scratch warehouse for a dry run.

        No data is copied: the clones reference this warehouse's files, which are immutable.
        As in ``read_star``, the fact table is snapshotted first.
        """
        clone = Warehouse.empty(self.spark)
        clone_tasks = {
            name: partial(clone.table(name).start_from, self.table(name))
            for name in table_names or STAR_TABLES
        }
        if FACTS in clone_tasks:
            clone_tasks.pop(FACTS)()
        run_in_parallel(self.spark, *clone_tasks.values())
        return clone
