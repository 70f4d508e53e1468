"""Streaming metrics for monitoring price survey collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gondola.functions.dates import week_start
from gondola.functions.money import mean_from_total
from gondola.functions.predicates import all_of
from gondola.operators.joins import join_lookup
from gondola.operators.selection import first_per_key
from gondola.plans.validation import (
    BRANCH_CODE,
    CHAIN_CODE,
    PRODUCT_CODE,
    SURVEY_DAY,
    SURVEY_PRICE,
    get_complete_rows,
)
from gondola.schemas import (
    DATE,
    DAY,
    LONG,
    MONEY,
    MONEY_SUM,
    PRICE,
    PRODUCT,
    RESERVED_LABELS,
    STAGED_SURVEY_SCHEMA,
    TEXT,
    UNKNOWN_KEY,
    struct,
)
from gondola.streaming.sinks import (
    MicroBatch,
    UpsertTable,
    count_row_occurrences,
    start,
)
from gondola.warehouse import Warehouse

LATE_ROWS = "late_rows"


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _merge_daily_prices(rows: DataFrame) -> DataFrame:
    min_max_exprs = F.min("min_price").alias("min_price"), F.max("max_price").alias(
        "max_price"
    )
    return rows.groupBy(DAY, "ds_categoria").agg(
        *_sum_columns("observations", "price_sum"), *min_max_exprs
    )


_DAILY_PRICES = UpsertTable(
    "daily_category_prices",
    struct(
        dt_pesquisa=DATE,
        ds_categoria=TEXT,
        observations=LONG,
        price_sum=MONEY_SUM,
        min_price=MONEY,
        max_price=MONEY,
    ),
    _merge_daily_prices,
)


def _merge_weekly_coverage(rows: DataFrame) -> DataFrame:
    """Merge metrics per chain and week. Row counts are running totals; branch and product counts are increments."""
    running_totals = (F.max(name).alias(name) for name in ("on_time_rows", "late_rows"))
    return rows.groupBy("chain", "week_start").agg(
        *running_totals, *_sum_columns("branches", "products")
    )


WEEKLY_COVERAGE = UpsertTable(
    "weekly_chain_coverage",
    struct(
        chain=LONG,
        week_start=DATE,
        on_time_rows=LONG,
        late_rows=LONG,
        branches=LONG,
        products=LONG,
    ),
    _merge_weekly_coverage,
)


def track_daily_prices(
    warehouse: Warehouse,
    staged: DataFrame,
    products: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates ``daily_prices``. Product codes missing from ``products`` count as unknown."""
    known_products = products.filter(F.col(PRODUCT.key) > 0).select(
        "cd_produto", PRODUCT.key, "ds_categoria"
    )
    category_lookup = first_per_key(known_products, ["cd_produto"], [PRODUCT.key])
    category = F.when(
        F.col(PRODUCT.key).isNull(), RESERVED_LABELS[UNKNOWN_KEY]
    ).otherwise(F.col("ds_categoria"))

    def upsert_batch(rows: DataFrame, batch: MicroBatch) -> None:
        metrics_df = join_lookup(rows, category_lookup, "cd_produto", "left").select(
            DAY,
            category.alias("ds_categoria"),
            F.lit(1).alias("observations"),
            *(
                F.col(PRICE).alias(name)
                for name in ("price_sum", "min_price", "max_price")
            ),
        )
        _DAILY_PRICES.upsert(warehouse, batch, metrics_df)

    prices = get_complete_rows(staged, [PRODUCT_CODE, SURVEY_DAY, SURVEY_PRICE]).select(
        "cd_produto", DAY, PRICE
    )
    return start(warehouse, _DAILY_PRICES.name, prices, upsert_batch, every)


def daily_prices(warehouse: Warehouse) -> DataFrame:
    """Return the count, average, minimum and maximum of the prices received per survey day and category."""
    avg_price = mean_from_total(F.col("price_sum"), F.col("observations")).alias(
        "avg_price"
    )
    return _DAILY_PRICES.read(warehouse).select(
        DAY, "ds_categoria", "observations", avg_price, "min_price", "max_price"
    )


def track_weekly_coverage(
    warehouse: Warehouse,
    staged: DataFrame,
    deadline_days: int = 7,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Start queries that update ``WEEKLY_COVERAGE`` and copy rows over ``deadline_days`` late to ``LATE_ROWS``.

    For each chain and week, count the on-time and late rows, and the distinct branches and products among
    the on-time rows. Previously seen values are kept in streaming state, so the distinct counts are exact.
    """
    fields = [SURVEY_DAY, CHAIN_CODE, BRANCH_CODE, PRODUCT_CODE]
    is_late = F.datediff(F.to_date("received_at"), DAY) > deadline_days
    is_valid = all_of(~field.fails(typed=False) for field in fields)
    late_df = staged.select("*", SURVEY_DAY.value()).filter(is_late & is_valid)
    late_table = warehouse.table(LATE_ROWS, STAGED_SURVEY_SCHEMA)
    late_table.create()

    def build_metric_keys(**codes: Column) -> Column:
        return F.array(
            *(
                F.struct(F.lit(name).alias("figure"), code.alias("code"))
                for name, code in codes.items()
            )
        )

    on_time_keys = build_metric_keys(
        on_time_rows=F.lit(0), branches=F.col("branch"), products=F.col("cd_produto")
    )
    metric_keys = F.inline(
        F.when(is_late, build_metric_keys(late_rows=F.lit(0))).otherwise(on_time_keys)
    )
    row_count = F.col("copies")
    increment = F.col("is_new").cast(LONG)
    values = {
        "on_time_rows": row_count,
        "late_rows": row_count,
        "branches": increment,
        "products": increment,
    }

    def upsert_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        metrics = (
            F.when(F.col("figure") == name, value).otherwise(0).alias(name)
            for name, value in values.items()
        )
        WEEKLY_COVERAGE.upsert(
            warehouse, batch, batch_df.select("chain", "week_start", *metrics)
        )

    counts_df = count_row_occurrences(
        get_complete_rows(staged, fields).select("chain", week_start(DAY), metric_keys)
    )
    return [
        start(warehouse, WEEKLY_COVERAGE.name, counts_df, upsert_batch, every),
        start(
            warehouse,
            LATE_ROWS,
            late_df,
            lambda rows, batch: batch.append(late_table, rows),
            every,
        ),
    ]
