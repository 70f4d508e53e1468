"""Parquet tables with atomic commits.

A plain Parquet append that fails midway leaves partial output. For the fact table that means data
loss: those files advance the high-water mark, so the missing rows are skipped permanently. Each
write therefore goes to its own folder and is then committed by a small versioned manifest that
lists the table's folders::

    f_pesquisa/data/<write id>/month=2019-07/part-....parquet
    f_pesquisa/manifests/0000000002.json

Committed files are never modified or deleted, so running reports are isolated from concurrent loads.
``unused_folders`` lists what a retention job may remove. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gondola.functions.dates import date_literal
from gondola.sources import files

# Maps each data folder of a table to its month partition, or None if it may contain any month.
Parts = Mapping[str, str | None]

MONTH = "_month"


def month_partition_value(date_column: str) -> Column:
    """Return the month partition value for a date column. Never null: null dates map to Spark's default partition."""
    return F.coalesce(
        F.substring(F.col(date_column).cast("string"), 1, 7),
        F.lit("__HIVE_DEFAULT_PARTITION__"),
    )


@dataclass(frozen=True)
class Manifest:
    """A table snapshot. ``notes`` holds the writer's progress metadata, committed atomically with the data."""

    version: int = 0
    parts: Parts = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    schema: dict | None = None


@dataclass(frozen=True)
class WriteResult:
    """The folders and metrics of a single write. The date range is set only for tables partitioned by month."""

    table: Table
    parts: Parts = field(default_factory=dict)
    count: int = 0
    first_date: date | None = None
    last_date: date | None = None

    def read(self) -> DataFrame:
        """Read back only the rows added by this write."""
        return self.table.read_parts(self.parts)


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``location``. Before the first write, reads fall back to ``<location>.parquet`` if present.

    Rows are cast to ``schema`` if one is declared, and partitioned by the month of the date column
    ``month_of`` if set. Partitioned writes sort the rows in each task. Without a declared schema, the sort is
    skipped if the input is already sorted by ``month_partition_value`` in a ``MONTH`` column, which is not stored.
    """

    spark: SparkSession = field(repr=False)
    location: str
    schema: StructType | None = field(default=None, repr=False)
    month_of: str | None = None

    def manifest(self) -> Manifest:
        """Return the current snapshot. Only the latest manifest is read, so older ones can be deleted."""
        if latest_path := files.find_last_matching_path(
            self.spark, f"{self.location}/manifests/*.json"
        ):
            return Manifest(**json.loads(files.read_text(self.spark, latest_path)))
        plain_path = f"{self.location}.parquet"
        return Manifest(
            parts=(
                {files.resolve_uri(self.spark, plain_path): None}
                if files.exists(self.spark, plain_path)
                else {}
            )
        )

    def exists(self) -> bool:
        return self.manifest() != Manifest()

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot, for tools that read the files directly."""
        return self._resolve(self.manifest().parts)

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes, which no new reader of this table will open."""
        referenced = {part.split("/month=")[0] for part in self.manifest().parts}
        written = (
            f"data/{name}"
            for name in files.list_subfolders(self.spark, f"{self.location}/data")
        )
        return self._resolve(part for part in written if part not in referenced)

    def read(self, *, missing_ok: bool = False) -> DataFrame:
        """Read all rows. With ``missing_ok``, a missing table returns an empty DataFrame with the declared schema."""
        manifest = self.manifest()
        if manifest == Manifest() and not missing_ok:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return self.read_parts(manifest.parts)

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read the given months, each identified by its first day, pruning other month partitions."""
        df = self.read_parts(_filter_parts_by_month(self.manifest().parts, months))
        return df.filter(
            F.trunc(self.month_of, "month").isin(
                [date_literal(month) for month in months]
            )
        )

    def read_period(self, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range, pruning month partitions outside it."""
        start_month = start_date.isoformat()[:7]
        end_month = end_date.isoformat()[:7]
        parts = self.manifest().parts
        df = self.read_parts(
            part
            for part, month in parts.items()
            if not month or start_month <= month <= end_month
        )
        return df.filter(
            F.col(self.month_of).between(
                date_literal(start_date), date_literal(end_date)
            )
        )

    def read_parts(self, parts: Iterable[str]) -> DataFrame:
        schema = self.schema
        if schema is None and (schema_json := self.manifest().schema):
            schema = StructType.fromJson(schema_json)
        if folders := self._resolve(parts):
            return self._load(folders, schema)
        null_columns = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def latest_date(self) -> date | None:
        """Return the maximum value of ``month_of``, scanning only the folders that can contain it."""
        parts = self.manifest().parts
        if not parts:
            return None
        latest_month = max(filter(None, parts.values()), default=None)
        df = self.read_parts(
            part for part, month in parts.items() if month in (None, latest_month)
        )
        if latest_month:
            df = df.filter(
                F.col(self.month_of) >= F.lit(f"{latest_month}-01").cast("date")
            )
        return df.agg(F.max(self.month_of)).first()[0]

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._publish(Manifest(), {}, self.schema)

    def start_from(self, source: Table) -> None:
        """Initialize this new table as a shallow clone of ``source``, sharing its data files."""
        manifest = source.manifest()
        if manifest != Manifest():
            folders = (
                files.resolve_uri(self.spark, folder)
                for folder in source._resolve(manifest.parts)
            )
            schema = (
                StructType.fromJson(manifest.schema)
                if manifest.schema
                else source.schema
            )
            self._publish(
                Manifest(),
                dict(zip(folders, manifest.parts.values())),
                schema,
                manifest.notes,
            )

    def append(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> WriteResult:
        """Append ``df`` to the table. An empty DataFrame leaves an existing table unchanged."""
        manifest = self.manifest()
        result = self._write(df)
        if result.count or manifest == Manifest():
            self._publish(
                manifest, {**manifest.parts, **result.parts}, df.schema, notes
            )
        return result

    def replace(
        self, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> WriteResult:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        manifest = self.manifest()
        result = self._write(df)
        self._publish(manifest, result.parts, df.schema, notes)
        return result

    def rewrite_months(
        self,
        months: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Rewrite the folders that can contain ``months`` using ``transform``, leaving the others unchanged."""
        self.rewrite_parts(
            lambda parts: _filter_parts_by_month(parts, months), transform, notes
        )

    def rewrite_parts(
        self,
        select_parts: Callable[[Parts], Collection[str]],
        transform: Callable[[DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Rewrite the folders returned by ``select_parts`` using ``transform``, leaving the others unchanged."""
        manifest = self.manifest()
        selected_parts = select_parts(manifest.parts)
        df = transform(self.read_parts(selected_parts))
        unchanged_parts = {
            part: month
            for part, month in manifest.parts.items()
            if part not in selected_parts
        }
        self._publish(
            manifest, {**unchanged_parts, **self._write(df).parts}, df.schema, notes
        )

    def _load(self, folders: list[str], schema: StructType | None) -> DataFrame:
        # Read a plain Parquet table separately from later writes, since its partition layout may differ.
        plain_paths = [folder for folder in folders if folder.endswith(".parquet")]
        managed_paths = [
            folder for folder in folders if not folder.endswith(".parquet")
        ]
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        df = reduce(
            DataFrame.unionByName,
            (reader.parquet(*paths) for paths in (plain_paths, managed_paths) if paths),
        )
        return df.select(*schema.names) if schema and df.columns != schema.names else df

    def _save(self, df: DataFrame, folder: str) -> None:
        writer = df.write
        if self.month_of:
            month = (
                F.col(MONTH)
                if MONTH in df.columns
                else month_partition_value(self.month_of)
            )
            writer = (
                df.withColumn("month", month).drop(MONTH).write.partitionBy("month")
            )
        writer.options(**files.NO_SUCCESS_MARKER).parquet(folder)

    def _write(self, df: DataFrame) -> WriteResult:
        """Write ``df`` to a new, uncommitted folder, collecting metrics in the same pass."""
        if self.schema:
            df = df.select(*self.schema.names).to(self.schema)
        metric_exprs = [F.count("*").alias("count")]
        if self.month_of:
            metric_exprs += [
                F.min(self.month_of).alias("first_date"),
                F.max(self.month_of).alias("last_date"),
            ]
        observation = Observation()
        part = f"data/{uuid4().hex}"
        output_folder = f"{self.location}/{part}"
        self._save(df.observe(observation, *metric_exprs), output_folder)
        metrics = observation.get
        if not metrics["count"]:
            fs, path = files.get_fs_and_path(self.spark, output_folder)
            fs.delete(path, True)
            return WriteResult(self)
        partitions = [
            name
            for name in files.list_subfolders(self.spark, output_folder)
            if name.startswith("month=")
        ]
        month_parts = {
            f"{part}/{name}": name.removeprefix("month=") for name in partitions
        }
        return WriteResult(self, month_parts or {part: None}, **metrics)

    def _publish(
        self,
        manifest: Manifest,
        parts: Parts,
        schema: StructType | None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the version after ``manifest`` with a single file rename. Fails if that version already exists."""
        schema = self.schema or schema
        if schema and self.month_of:
            schema = StructType([column for column in schema if column.name != MONTH])
        next_manifest = Manifest(
            manifest.version + 1,
            dict(parts),
            {**manifest.notes, **(notes or {})},
            schema and schema.jsonValue(),
        )
        temp_path = f"{self.location}/manifests/draft-{uuid4().hex}"
        files.write_text(self.spark, temp_path, json.dumps(asdict(next_manifest)))
        files.rename(
            self.spark,
            temp_path,
            f"{self.location}/manifests/{next_manifest.version:010d}.json",
        )

    def _resolve(self, parts: Iterable[str]) -> list[str]:
        return [
            f"{self.location}/{part}" if part.startswith("data/") else part
            for part in parts
        ]


def _filter_parts_by_month(parts: Parts, months: Collection[date]) -> Parts:
    partition_values = {None, *(month.isoformat()[:7] for month in months)}
    return {part: month for part, month in parts.items() if month in partition_values}
