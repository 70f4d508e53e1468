"""Streaming warehouse load from incoming files.

The checkpoint tracks which files are new, so there is no date watermark: late rows are loaded, and a day may
span any number of files. The calendar and product dimensions are loaded beforehand by ``prepare_warehouse``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gondola.concurrency import run_in_parallel
from gondola.functions.predicates import any_of
from gondola.plans import members
from gondola.plans.dimensions import insert_members, load_dimension
from gondola.plans.facts import key_maps, to_facts
from gondola.plans.load import LoadSettings
from gondola.plans.staging import (
    SURVEY_LINES,
    malformed_lines,
    records,
    report_refusals,
)
from gondola.plans.validation import (
    ALL_SURVEY_FIELDS,
    get_invalid_rows,
    raise_if_rejected,
    with_digest,
)
from gondola.schemas import (
    CALENDAR,
    DAY,
    FACTS,
    STAGED_SURVEY,
    STAGED_SURVEY_SCHEMA,
    STAR_TABLES,
    SURVEY_FIELDS,
)
from gondola.sources.delimited import SEPARATOR, Layout, with_headers
from gondola.sources.scratch import materialize
from gondola.streaming.sinks import MicroBatch, start
from gondola.warehouse import Warehouse

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def prepare_warehouse(
    warehouse: Warehouse, catalogue_df: DataFrame, settings: LoadSettings
) -> None:
    """Create the star schema and load the calendar and product dimensions, which are not derived from price rows."""
    calendar_df = members.build_calendar_for_period(
        warehouse.spark, settings.first_day, settings.last_day
    )
    products = members.products(catalogue_df)
    run_in_parallel(
        warehouse.spark,
        partial(insert_members, warehouse, CALENDAR, calendar_df),
        partial(
            load_dimension,
            warehouse,
            products,
            strict=settings.strict,
            load_time=settings.load_time,
        ),
    )
    for name in STAR_TABLES:
        warehouse.table(name).create()


def _parse_and_split_batch(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse a micro-batch in one pass into valid and invalid rows, partitioned so each can be read independently.

    Invalid rows keep all raw columns. Valid rows keep their typed columns and the dimension source columns.
    """
    is_invalid = F.col("faulty")
    dimension_columns = members.get_dimension_source_columns()
    typed_df = staged.select("*", *(field.value() for field in ALL_SURVEY_FIELDS))
    flagged_df = typed_df.withColumn(
        "faulty", any_of(field.fails() for field in ALL_SURVEY_FIELDS)
    )
    flagged_df = flagged_df.withColumns(
        {
            name: F.when(is_invalid, F.col(name))
            for name in staged.columns
            if name not in dimension_columns
        }
    )
    # A task falls back to sorting at this many open files; it needs two. The session is private to the stream.
    conf = staged.sparkSession.conf
    original_max_writers = conf.get(_MAX_FILE_WRITERS_CONF)
    conf.set(_MAX_FILE_WRITERS_CONF, 3)
    try:
        materialized_df = materialize(flagged_df, partition_by=["faulty"])
    finally:
        conf.set(_MAX_FILE_WRITERS_CONF, original_max_writers)
    return materialized_df.filter(~is_invalid), materialized_df.filter(is_invalid)


def _load_batch(
    warehouse: Warehouse, settings: LoadSettings, staged: DataFrame, batch: MicroBatch
) -> None:
    """Insert the batch's new dimension members, then its facts. Invalid or undated rows are excluded from both."""
    valid_df, invalid_df = _parse_and_split_batch(staged)
    rejected_df = get_invalid_rows(
        invalid_df.select(*staged.columns), ALL_SURVEY_FIELDS
    )
    if settings.strict:
        raise_if_rejected(rejected_df)
    accepted_df = valid_df.filter(F.col(DAY).isNotNull())
    dimension_updates, _ = members.scan_survey(accepted_df, settings.default_city)
    run_in_parallel(
        warehouse.spark,
        partial(
            batch.append, warehouse.quarantine(STAGED_SURVEY), with_digest(rejected_df)
        ),
        *(
            partial(insert_members, warehouse, update.dimension, update.members)
            for update in dimension_updates
        ),
    )
    lookups = key_maps(warehouse, every_spelling=settings.every_spelling)
    facts_df = to_facts(
        accepted_df,
        lookups,
        settings.load_time,
        tallies=[update.tally for update in dimension_updates],
    )
    batch.append(warehouse.table(FACTS), facts_df)


def load_row_stream(
    warehouse: Warehouse,
    staged: DataFrame,
    settings: LoadSettings,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of staged rows with exactly-once semantics."""
    return start(
        warehouse, "load_rows", staged, partial(_load_batch, warehouse, settings), every
    )


def load_line_stream(
    warehouse: Warehouse,
    lines_df: DataFrame,
    settings: LoadSettings,
    every: str | None = None,
    *,
    by_header: bool = True,
    separator: str = SEPARATOR,
) -> StreamingQuery:
    """Load a stream of raw delimited lines with exactly-once semantics, quarantining malformed lines."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # Splits are read in any order, so offset the IDs of a file's later splits to sort them after its header.
        line_id = F.monotonically_increasing_id() + F.when(
            F.col("split_start") > 0, 2**62
        ).otherwise(0)
        numbered_df = batch_df.select(line_id.alias("line_id"), "*").drop("split_start")
        layout = Layout(SURVEY_FIELDS, separator)
        if by_header:
            numbered_df, layout = with_headers(numbered_df, SURVEY_FIELDS, separator)
            report_refusals(layout, strict=settings.strict)
        rejected_df = malformed_lines(numbered_df, layout)
        if settings.strict:
            raise_if_rejected(rejected_df)
        _load_batch(
            warehouse,
            settings,
            records(numbered_df, layout).to(STAGED_SURVEY_SCHEMA),
            batch,
        )
        batch.append(warehouse.quarantine(SURVEY_LINES), with_digest(rejected_df))

    return start(warehouse, "load_lines", lines_df, process_batch, every)
