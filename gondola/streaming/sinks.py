"""Exactly-once sinks that write micro-batches to warehouse tables.

Spark replays incomplete micro-batches. To keep writes idempotent, each table records the last batch ID
per stream in the same manifest that commits the rows, and skips that batch if it is replayed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gondola.operators.sizing import estimate_size_bytes
from gondola.sources.scratch import materialize, scratch_scope
from gondola.sources.table import Table
from gondola.warehouse import Warehouse

# State never expires here, so store it on disk rather than on the heap, unless the session overrides this.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, identified by its stream name (``stream``) and batch ID (``number``)."""

    stream: str
    number: int

    @property
    def note(self) -> dict[str, int]:
        return {f"last batch of {self.stream}": self.number}

    def is_in(self, table: Table) -> bool:
        (last_batch_key,) = self.note
        return table.manifest().notes.get(last_batch_key, -1) >= self.number

    def append(self, table: Table, df: DataFrame) -> None:
        """Append this batch's rows to a table, unless the batch is already committed.

        The DataFrame is evaluated either way, because evaluation is what advances the streaming state.
        """
        if self.is_in(table):
            df.write.format("noop").mode("append").save()
        else:
            table.append(df, self.note)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per key, upserted by every micro-batch.

    ``merge`` reduces rows of this schema to one per key, and must give the same result however they
    are grouped. A batch appends only its own merged rows, so its cost does not grow with the table,
    and readers merge the rest. Once ``compact_after`` parts accumulate, the newest are compacted.
    A large older part is rewritten only once the newer ones total half its size. Every file is
    sorted by the ``sorted_by`` columns, so filters on them can skip most pages.
    """

    name: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 16
    sorted_by: Sequence[str] = ()

    def stored(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.name, self.schema)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.merge(self.stored(warehouse).read(missing_ok=True)).to(self.schema)

    def upsert(
        self, warehouse: Warehouse, batch: MicroBatch, batch_df: DataFrame
    ) -> None:
        table = self.stored(warehouse)
        if len(table.manifest().parts) < self.compact_after or batch.is_in(table):
            updates_df = self.merge(batch_df)
            batch.append(
                table,
                (
                    updates_df.sortWithinPartitions(*self.sorted_by)
                    if self.sorted_by
                    else updates_df
                ),
            )
            return

        def compact(existing_df: DataFrame) -> DataFrame:
            merged_df = self.merge(existing_df.union(batch_df.to(self.schema)))
            return (
                materialize(merged_df).orderBy(*self.sorted_by)
                if self.sorted_by
                else merged_df
            )

        table.rewrite_parts(
            lambda parts: _select_parts_to_compact(table, list(parts)),
            compact,
            batch.note,
        )


def _select_parts_to_compact(table: Table, parts: list[str]) -> list[str]:
    """Select parts newest first, stopping before one that is over twice the combined size of all newer parts."""
    selected_parts, total_bytes = [], 0
    for part in reversed(parts):
        part_bytes = estimate_size_bytes(table.read_parts([part]))
        if selected_parts and part_bytes > 2 * total_bytes:
            break
        selected_parts.append(part)
        total_bytes += part_bytes
    return selected_parts


def count_row_occurrences(stream_df: DataFrame) -> DataFrame:
    """Return each micro-batch's distinct rows with a running count (``copies``) and an ``is_new`` flag.

    ``dropDuplicates`` would shuffle every duplicate to the one task that holds the row's state, whereas
    an aggregation combines duplicates map-side. A row is new if it was first and last seen in the same
    batch. ``current_timestamp`` identifies the batch, even on replay.
    """
    grouped = stream_df.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return grouped.agg(
        F.count("*").alias("copies"),
        (F.min("_batch") == F.max("_batch")).alias("is_new"),
    )


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings while a query starts, which is when it copies the session conf."""
    with _STREAM_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume the warehouse's streaming query ``name``, calling ``process_batch`` for each micro-batch.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes
    all available files and then terminates.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, MicroBatch(name, batch_id))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _default_state_settings(stream_df.sparkSession):
        return writer.start(
            checkpointLocation=f"{warehouse.location}/checkpoints/{name}"
        )
