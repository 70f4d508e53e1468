"""Run each streaming job to completion by replaying the staged rows in ``data_dir`` into a scratch warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gondola.analytics.distribution import compute_median_prices
from gondola.reports.star import star_join
from gondola.schemas import DAY, FACTS, PRICE, PRODUCT, STAGED_CATALOGUE, STAGED_SURVEY
from gondola.sources.scratch import materialize
from gondola.streaming import figures, load, prices
from gondola.streaming.replay import replay
from gondola.warehouse import Warehouse

NATURAL_KEYS = (
    "dt_referencia",
    "cd_produto",
    "cd_bairro",
    "cd_rede",
    "cd_filial",
    "cd_unidade_medida",
    "cd_embalagem",
)
# Replay only the staged columns that the price streams read.
_PRICE_COLUMNS = (
    *prices.ARRIVAL_ORDER,
    *(field.source for field in prices.OBSERVATION_FIELDS),
)


def _replay_stream(
    source: Warehouse, job: Callable, *job_args, columns: Sequence[str] = _PRICE_COLUMNS
) -> Warehouse:
    target = Warehouse.empty(source.spark)
    replay(
        source.read(STAGED_SURVEY).select(*columns),
        lambda stream_df: job(target, stream_df, *job_args),
    )
    return target


def stream_daily_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running price aggregates per survey date and category."""
    source = Warehouse(spark, data_dir)
    return figures.daily_prices(
        _replay_stream(source, figures.track_daily_prices, source.read(PRODUCT.table))
    )


def stream_weekly_chain_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly coverage per chain, with late rows counted separately."""
    target = _replay_stream(
        Warehouse(spark, data_dir), figures.track_weekly_coverage, columns=["*"]
    )
    return figures.WEEKLY_COVERAGE.read(target)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each store and product."""
    target = _replay_stream(Warehouse(spark, data_dir), prices.track_latest_prices)
    return prices.LATEST_PRICES.read(target).drop("received_at")


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct observations, removing duplicates from resent visits and double-entered prices."""
    return _replay_stream(Warehouse(spark, data_dir), prices.drop_resent_rows).read(
        prices.UNIQUE_OBSERVATIONS
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each incoming observation that changed a product's current price in a store."""
    return _replay_stream(Warehouse(spark, data_dir), prices.track_price_changes).read(
        prices.PRICE_CHANGES
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming prices above twice, or below half, their product's median in the warehouse."""
    source = Warehouse(spark, data_dir)
    median_prices_df = materialize(
        compute_median_prices(source.read(FACTS), source.read(PRODUCT.table))
    )
    return _replay_stream(source, prices.raise_price_alerts, median_prices_df).read(
        prices.PRICE_ALERTS
    )
