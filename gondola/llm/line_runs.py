"""An LSM-style index of all line hashes seen so far, stored as sorted runs in a folder.

A run is a Parquet table of line hashes and the document that owns each line, bucketed and sorted by
hash. Each batch is shuffled once into the same buckets and sort-merge anti-joined against every run
without shuffling the run. The remaining lines become a new level-0 run. Every ``fanout`` runs of one
level are compacted into one run of the next, so the run count is logarithmic in the batch count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.operators.sizing import get_shuffle_partitions
from gondola.sources import files

LINE_HASH = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high bigint, hash_low bigint, owner bigint"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)-\w+")


class Run(NamedTuple):
    """A sorted run of the lines first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    buckets: int
    folder: str

    @property
    def batches(self) -> int:
        """The number of batches covered, which is ``fanout`` to the power of the run's level."""
        return self.last - self.first + 1


class LineRuns:
    """Manage the sorted runs under ``folder``. Only one writer at a time is supported.

    Choose ``buckets`` for the eventual size of the index. It is fixed by the first run and defaults
    to the session's shuffle partitions. A run becomes visible only once it is fully written, so a
    failed job can safely be rerun. Compacted runs are not deleted: see ``unused_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 4,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark = spark
        self.folder = files.resolve_uri(spark, folder)
        self.fanout = fanout
        self.buckets = next(
            (run.buckets for run in self.runs()),
            buckets or get_shuffle_partitions(spark),
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        matches = filter(
            None,
            map(_RUN_NAME.fullmatch, files.list_subfolders(self.spark, self.folder)),
        )
        all_runs = [
            Run(*map(int, match.groups()), f"{self.folder}/{match[0]}")
            for match in matches
        ]
        active_runs: list[Run] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.last)):
            if (not active_runs or run.first > active_runs[-1].last) and files.exists(
                self.spark, f"{run.folder}/_COMPLETE"
            ):
                active_runs.append(run)
        return active_runs

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and incomplete runs, which a retention job may delete between batches."""
        names = filter(
            _RUN_NAME.fullmatch, files.list_subfolders(self.spark, self.folder)
        )
        return sorted(
            {f"{self.folder}/{name}" for name in names}
            - {run.folder for run in self.runs()}
        )

    def add(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Index a batch of lines (``LINE_HASH`` and ``id``) and return the run holding each new line's ``owner``.

        A line not seen in an earlier batch is owned by the smallest id that contains it. Batch ids
        are consecutive from 0. A batch that is already indexed is skipped, so replays are idempotent.
        """
        runs = self.runs()
        next_batch_id = runs[-1].last + 1 if runs else 0
        if not 0 <= batch_id <= next_batch_id:
            raise ValueError(
                f"batch {batch_id} is out of turn; the next one is {next_batch_id}"
            )
        if batch_id == next_batch_id:
            new_lines = lines.groupBy(*LINE_HASH).agg(F.min("id").alias("owner"))
            if self.buckets != get_shuffle_partitions(self.spark):
                new_lines = new_lines.repartition(self.buckets, *LINE_HASH)
            for run in self._compacted(runs):
                new_lines = new_lines.join(
                    self.read(run).hint("merge"), LINE_HASH, "left_anti"
                )
            runs = [self._write(new_lines, batch_id, batch_id)]
        batch_run = next(run for run in runs if run.first <= batch_id <= run.last)
        return self.spark.read.schema(_RUN_SCHEMA).parquet(batch_run.folder)

    def read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table, so that joining on the hash does not shuffle it."""
        bucket_columns = ", ".join(LINE_HASH)
        location = run.folder.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _compacted(self, runs: list[Run]) -> list[Run]:
        while (
            len(runs) >= self.fanout and runs[-self.fanout].batches <= runs[-1].batches
        ):
            older_runs = runs[: -self.fanout]
            runs_to_merge = runs[-self.fanout :]
            merged = reduce(DataFrame.union, map(self.read, runs_to_merge)).repartition(
                self.buckets, *LINE_HASH
            )
            runs = [
                *older_runs,
                self._write(merged, runs_to_merge[0].first, runs_to_merge[-1].last),
            ]
        return runs

    def _write(self, owners: DataFrame, first_batch: int, last_batch: int) -> Run:
        folder = f"{self.folder}/batches-{first_batch}-{last_batch}-buckets-{self.buckets}-{uuid4().hex}"
        with self._table_name() as name:
            owners.write.bucketBy(self.buckets, *LINE_HASH).sortBy(
                *LINE_HASH
            ).saveAsTable(name, "parquet", path=folder)
        files.write_text(self.spark, f"{folder}/_COMPLETE", "")
        return Run(first_batch, last_batch, self.buckets, folder)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing for named tables. These are external, so dropping one keeps its files.
        """
        name = f"gondola_line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
