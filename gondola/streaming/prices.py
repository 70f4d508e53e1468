"""Streaming jobs that track prices per store and product. They use natural keys, not surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gondola.analytics.distribution import classify_deviation
from gondola.functions.predicates import any_of
from gondola.operators.joins import join_lookup
from gondola.operators.selection import first_per_key, last_per_key
from gondola.plans.validation import (
    BRANCH_CODE,
    CHAIN_CODE,
    PRODUCT_CODE,
    SURVEY_DAY,
    SURVEY_PRICE,
    get_complete_rows,
)
from gondola.schemas import DATE, DAY, DOUBLE, LONG, MONEY, PRICE, TEXT, TIME, struct
from gondola.sources.scratch import materialize
from gondola.streaming.sinks import (
    MicroBatch,
    UpsertTable,
    count_row_occurrences,
    start,
)
from gondola.warehouse import Warehouse

OBSERVATION_FIELDS = (CHAIN_CODE, BRANCH_CODE, PRODUCT_CODE, SURVEY_DAY, SURVEY_PRICE)
STORE_PRODUCT_KEY = ("chain", "branch", "cd_produto")
ARRIVAL_ORDER = ("received_at", "line_id")
_OBSERVATION_TYPES = {
    "chain": LONG,
    "branch": LONG,
    "cd_produto": LONG,
    DAY: DATE,
    "price": MONEY,
}

LATEST_PRICES = UpsertTable(
    "latest_prices",
    struct(**_OBSERVATION_TYPES, line_id=LONG, received_at=TIME),
    lambda df: last_per_key(df, STORE_PRODUCT_KEY, [DAY, *ARRIVAL_ORDER]),
)
_ACCEPTED_PRICES = UpsertTable(
    "accepted_prices",
    struct(**_OBSERVATION_TYPES, store=LONG),
    lambda df: last_per_key(df, STORE_PRODUCT_KEY, [DAY]).withColumn(
        "store", _store_hash()
    ),
    sorted_by=["store", "cd_produto"],
)
# Batches with more stores than this skip predicate pushdown and scan all stored prices.
_MAX_PUSHDOWN_STORES = 100

UNIQUE_OBSERVATIONS = "unique_observations"
PRICE_CHANGES = "price_changes"
PRICE_ALERTS = "price_alerts"
_CHANGE_SCHEMA = struct(
    line_id=LONG, **_OBSERVATION_TYPES, previous_date=DATE, previous_price=MONEY
)
_ALERT_SCHEMA = struct(
    line_id=LONG, cd_produto=LONG, price=MONEY, usual_price=DOUBLE, direction=TEXT
)


def observations(staged: DataFrame) -> DataFrame:
    """Return typed rows that have a valid store, product, date and price."""
    return get_complete_rows(staged, OBSERVATION_FIELDS).select(
        *STORE_PRODUCT_KEY, DAY, F.col(PRICE).alias("price"), *ARRIVAL_ORDER
    )


def track_latest_prices(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert into ``LATEST_PRICES`` by latest survey date, so a late row never overwrites a newer price."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        LATEST_PRICES.upsert(warehouse, batch, batch_df)

    return start(
        warehouse, LATEST_PRICES.name, observations(staged), process_batch, every
    )


def drop_resent_rows(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate on store, product, date and price into ``UNIQUE_OBSERVATIONS``, however late duplicates arrive."""
    table = warehouse.table(UNIQUE_OBSERVATIONS, struct(**_OBSERVATION_TYPES))
    table.create()
    new_df = count_row_occurrences(observations(staged).drop(*ARRIVAL_ORDER)).filter(
        "is_new"
    )
    return start(
        warehouse,
        UNIQUE_OBSERVATIONS,
        new_df,
        lambda batch_df, batch: batch.append(table, batch_df),
        every,
    )


def _accept_in_order_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return batch rows dated after all earlier arrivals for their key, with the previous date and price.

    Only the first arrival for a date can be accepted, so the windows process one row per date.
    """
    first_arrivals_df = first_per_key(
        batch_df, [*STORE_PRODUCT_KEY, DAY], ARRIVAL_ORDER
    )
    # The existing price has a null arrival time, so it sorts before the new rows.
    arrival_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(*ARRIVAL_ORDER)
    max_prior_date = F.max(DAY).over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_arrivals_df.unionByName(existing_df, allowMissingColumns=True)
        .withColumn("accepted", max_prior_date.isNull() | (F.col(DAY) > max_prior_date))
        .filter("accepted")
        .withColumns(
            {
                "previous_date": F.lag(DAY).over(arrival_window),
                "previous_price": F.lag("price").over(arrival_window),
            }
        )
        .filter(F.col("line_id").isNotNull())
    )


def _store_hash() -> Column:
    """Hash the store key. Parquet min/max statistics are per column, and a page with two chains spans all branches."""
    return F.xxhash64("chain", "branch")


def _filter_to_batch_stores(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Filter existing prices to a small batch's stores. They are sorted by store, so Parquet skips the other pages.

    Page skipping works for OR-ed equality predicates, whereas a long ``IN`` list is pushed down only as min/max.
    Files without the ``store`` column are scanned in full.
    """
    stores = batch_df.select(_store_hash()).distinct().take(_MAX_PUSHDOWN_STORES + 1)
    if len(stores) > _MAX_PUSHDOWN_STORES:
        return existing_df
    return existing_df.filter(
        any_of(
            [F.col("store").isNull(), *(F.col("store") == store for (store,) in stores)]
        )
    )


def track_price_changes(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append an event to ``PRICE_CHANGES`` whenever a newer survey date has a different price.

    Late rows and duplicates for a date are ignored. Files must arrive in ``received_at`` order.
    A batch's events are committed before its prices are upserted, so a replay produces the same events.
    """
    events_table = warehouse.table(PRICE_CHANGES, _CHANGE_SCHEMA)
    events_table.create()
    state_table = _ACCEPTED_PRICES.stored(warehouse)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        existing_df = state_table.read(missing_ok=True)
        if state_table.exists():
            batch_df = materialize(batch_df)
            existing_df = join_lookup(
                _filter_to_batch_stores(existing_df, batch_df),
                batch_df.select(*STORE_PRODUCT_KEY).distinct(),
                STORE_PRODUCT_KEY,
                "left_semi",
            )
        accepted_df = materialize(
            _accept_in_order_rows(
                batch_df, _ACCEPTED_PRICES.merge(existing_df).drop("store")
            )
        )
        batch.append(
            events_table, accepted_df.filter(F.col("price") != F.col("previous_price"))
        )
        _ACCEPTED_PRICES.upsert(
            warehouse, batch, accepted_df.select(*_OBSERVATION_TYPES)
        )

    return start(warehouse, PRICE_CHANGES, observations(staged), process_batch, every)


def raise_price_alerts(
    warehouse: Warehouse,
    staged: DataFrame,
    usual: DataFrame,
    factor: float = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``PRICE_ALERTS`` each price more than ``factor`` times above or below its product's baseline.

    ``usual`` has a baseline ``usual_price`` per ``cd_produto``. Every batch reads it, so pass a materialized table.
    """
    alerts_table = warehouse.table(PRICE_ALERTS, _ALERT_SCHEMA)
    alerts_table.create()
    typed_df = get_complete_rows(staged, [PRODUCT_CODE, SURVEY_PRICE])
    prices_df = typed_df.select("line_id", "cd_produto", F.col(PRICE).alias("price"))
    direction = classify_deviation(F.col("price"), F.col("usual_price"), factor)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        classified_df = join_lookup(batch_df, usual, "cd_produto").withColumn(
            "direction", direction
        )
        batch.append(alerts_table, classified_df.filter(F.col("direction").isNotNull()))

    return start(warehouse, PRICE_ALERTS, prices_df, process_batch, every)
