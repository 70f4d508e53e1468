"""The command line. ``python -m gondola --help`` lists the commands."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gondola.analytics.sketches import refresh_variety_sketches
from gondola.catalog import discover_queries
from gondola.errors import BadInputError, PublishError
from gondola.functions.predicates import ALL, all_except, only
from gondola.maintenance.backfill import backfill
from gondola.maintenance.compaction import compact_star
from gondola.maintenance.keys import merge_duplicates, repair_dates
from gondola.maintenance.products import identify_unknown_products, upsert_products
from gondola.maintenance.rollback import roll_back
from gondola.maintenance.stores import refresh_store_history
from gondola.maintenance.summary import build_summary, merge_delivery
from gondola.plans import members
from gondola.plans.dimensions import insert_members, load_dimension
from gondola.plans.facts import load_facts
from gondola.plans.load import LoadSettings, load_files
from gondola.plans.slicing import slice_dump
from gondola.plans.staging import lines_and_layout, stage_catalogue, stage_files
from gondola.publishing.database import import_star, publish_star
from gondola.publishing.declared import load_declared_tables
from gondola.publishing.extracts import (
    export_prices,
    refresh_product_panels,
    refresh_snapshot,
)
from gondola.reports.dashboards import build_market_dashboard, build_product_dashboard
from gondola.reports.prices import Extreme
from gondola.schemas import (
    CALENDAR,
    CATALOGUE_FIELDS,
    SENTINEL_DATE,
    STAGED_CATALOGUE,
    STAGED_SURVEY,
    SURVEY_FIELDS,
)
from gondola.session import build_session
from gondola.sources.database import SETTINGS_PREFIX, Database
from gondola.sources.delimited import SEPARATOR
from gondola.sources.scratch import scratch_scope
from gondola.streaming.load import load_line_stream, prepare_warehouse
from gondola.streaming.sources import read_raw_stream
from gondola.warehouse import Warehouse


def _make_dimension_job(offer: Callable[[DataFrame], members.Offer]) -> Callable:
    return lambda warehouse, staged: load_dimension(warehouse, offer(staged))


def _get_database(spark: SparkSession) -> Database:
    if (database := Database.from_settings(spark)) is None:
        raise SystemExit(
            f"gondola: set {SETTINGS_PREFIX}url, and the user and password beside it"
        )
    return database


# The jobs of the ``run`` command. Each takes the warehouse, and then the staging tables listed with it.
JOBS = {
    "load-neighbourhoods": (_make_dimension_job(members.neighbourhoods), STAGED_SURVEY),
    "load-packagings": (_make_dimension_job(members.packagings), STAGED_SURVEY),
    "load-stores": (_make_dimension_job(members.stores), STAGED_SURVEY),
    "load-units": (_make_dimension_job(members.units), STAGED_SURVEY),
    "load-products": (_make_dimension_job(members.products), STAGED_CATALOGUE),
    "load-facts": (load_facts, STAGED_SURVEY),
    "backfill": (backfill, STAGED_SURVEY),
    "upsert-products": (upsert_products, STAGED_CATALOGUE),
    "repair-products": (identify_unknown_products, STAGED_SURVEY, STAGED_CATALOGUE),
    "repair-dates": (repair_dates,),
    "merge-members": (merge_duplicates,),
    "compact": (compact_star,),
    "store-history": (refresh_store_history, STAGED_SURVEY),
    "build-summary": (build_summary,),
    "merge-summary": (merge_delivery, STAGED_SURVEY),
    "variety-sketches": (refresh_variety_sketches,),
    "snapshot": (refresh_snapshot,),
    "panels": (refresh_product_panels,),
    "design-tables": (lambda warehouse: load_declared_tables(warehouse, "design"),),
    "to-database": (
        lambda warehouse: publish_star(warehouse, _get_database(warehouse.spark)),
    ),
    "from-database": (
        lambda warehouse: import_star(_get_database(warehouse.spark), warehouse),
    ),
}


def _build_load_settings(options: Namespace) -> LoadSettings:
    return LoadSettings(
        options.first_day,
        options.last_day,
        default_city=options.default_city,
        strict=options.strict,
    )


def _get_format_options(options: Namespace) -> dict:
    return {"by_header": not options.by_position, "separator": options.separator}


def _open_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _load(options: Namespace) -> None:
    """stage raw files and load all seven tables from them"""
    warehouse = _open_warehouse(options)
    settings = replace(
        _build_load_settings(options), hold_future_rows=options.hold_future_rows
    )
    report = load_files(
        warehouse,
        options.prices,
        options.catalogue,
        settings,
        **_get_format_options(options),
    )
    for table, added in report.added_rows.items():
        print(f"{table}: {added} added, {report.rejected_rows[table]} rejected")


def _stage(options: Namespace) -> None:
    """stage raw files without loading them, for the audits to look at"""
    stage_files(
        _open_warehouse(options),
        options.prices,
        options.catalogue,
        **_get_format_options(options),
    )


def _calendar(options: Namespace) -> None:
    """add the days of a period to the calendar"""
    warehouse = _open_warehouse(options)
    insert_members(
        warehouse,
        CALENDAR,
        members.build_calendar_for_period(
            warehouse.spark, options.first_day, options.last_day
        ),
    )


def _stream(options: Namespace) -> None:
    """load raw price files as they arrive in a folder"""
    warehouse = _open_warehouse(options)
    settings = _build_load_settings(options)
    with scratch_scope(spark := warehouse.spark):
        stage_catalogue(
            warehouse,
            *lines_and_layout(
                spark,
                options.catalogue,
                CATALOGUE_FIELDS,
                **_get_format_options(options),
            ),
        )
    prepare_warehouse(warehouse, warehouse.read(STAGED_CATALOGUE), settings)
    lines = read_raw_stream(warehouse.spark, options.inbox, options.files_per_batch)
    load_line_stream(
        warehouse, lines, settings, options.every, **_get_format_options(options)
    ).awaitTermination()


def _slice(options: Namespace) -> None:
    """cut a period out of a raw dump, and print the folder with the new files"""
    spark = build_session()
    with scratch_scope(spark):
        lines, fields = lines_and_layout(
            spark, options.dump, SURVEY_FIELDS, **_get_format_options(options)
        )
        print(
            *slice_dump(
                lines, options.output, options.first_day, options.last_day, fields
            ).folders
        )


def _run(options: Namespace) -> None:
    """run one load, maintenance or publishing job on a warehouse, in place"""
    warehouse = _open_warehouse(options)
    job, *inputs = JOBS[options.job]
    with scratch_scope(warehouse.spark):
        outcome = job(warehouse, *map(warehouse.read, inputs))
        if isinstance(outcome, DataFrame):
            outcome.show()


def _rollback(options: Namespace) -> None:
    """take the facts that were loaded since some time back out"""
    warehouse = _open_warehouse(options)
    with scratch_scope(warehouse.spark):
        roll_back(warehouse, options.since).filter("removed_facts > 0").orderBy(
            "month_start"
        ).show()


def _export(options: Namespace) -> None:
    """write the latest prices as delimited files, and print their folder"""
    print(*export_prices(_open_warehouse(options), options.output).folders())


def _show_or_save_results(
    options: Namespace, compute: Callable[[Warehouse], Mapping[str, DataFrame]]
) -> None:
    """Show the first rows of each named result, or save all its rows in a folder of that name."""
    warehouse = _open_warehouse(options)
    if getattr(options, "first_day", None) or getattr(options, "last_day", None):
        warehouse = warehouse.during(
            options.first_day or SENTINEL_DATE, options.last_day or date.max
        )
    with scratch_scope(warehouse.spark):
        for name, result in compute(warehouse).items():
            if options.output:
                result.write.parquet(f"{options.output}/{name}")
            else:
                print(name)
                result.show(options.rows, truncate=60)


def _market(options: Namespace) -> None:
    """report prices and variety by category, neighbourhood, packaging and company"""
    categories = only(*options.category) if options.category else ALL
    places = all_except(*options.without_neighbourhood)
    stores = all_except(*options.without_store)
    products = only(*options.product) if options.product else ALL
    _show_or_save_results(
        options,
        lambda warehouse: build_market_dashboard(
            warehouse, categories, places, stores, products
        ),
    )


def _product(options: Namespace) -> None:
    """report one product's prices by chain and by day"""
    mode = Extreme.LOWEST if options.lowest else Extreme.HIGHEST
    _show_or_save_results(
        options,
        lambda warehouse: build_product_dashboard(
            warehouse, options.name, mode, full_dates=options.full_dates
        ),
    )


def _query(options: Namespace) -> None:
    """show or save the result of a ready-made query; the warehouse is not changed"""
    query = discover_queries()[options.name]
    _show_or_save_results(
        options,
        lambda warehouse: {options.name: query(warehouse.spark, warehouse.location)},
    )


def _sql(options: Namespace) -> None:
    """show or save the result of a Spark SQL query over the staging and star tables"""

    def compute(warehouse: Warehouse) -> dict[str, DataFrame]:
        warehouse.create_views()
        return {"result": warehouse.spark.sql(options.statement)}

    _show_or_save_results(options, compute)


def _list(options: Namespace) -> None:
    """list the ready-made queries"""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _parser() -> ArgumentParser:
    warehouse, period, rules, catalogue, prices, header = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument("warehouse", help="folder of the warehouse")
    period.add_argument(
        "--first-day", required=True, type=date.fromisoformat, help="as 2019-01-01"
    )
    period.add_argument(
        "--last-day", required=True, type=date.fromisoformat, help="included"
    )
    rules.add_argument(
        "--default-city",
        default=members.DEFAULT_CITY,
        help="for neighbourhoods that name none",
    )
    rules.add_argument(
        "--strict",
        action="store_true",
        help="stop at bad input instead of quarantining it",
    )
    catalogue.add_argument(
        "--catalogue",
        required=True,
        nargs="+",
        help="catalogue files, folders or patterns",
    )
    prices.add_argument(
        "--prices", required=True, nargs="+", help="price files, folders or patterns"
    )
    header.add_argument(
        "--by-position",
        action="store_true",
        help="take fields in the standard order, not by header",
    )
    header.add_argument(
        "--separator", default=SEPARATOR, help="the character between fields"
    )

    parser = ArgumentParser(
        prog="gondola", description="A shelf-price warehouse on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.lstrip("_")
        own = commands.add_parser(
            name, parents=shared, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        return own

    load = command(_load, warehouse, prices, catalogue, header, period, rules)
    load.add_argument(
        "--hold-future-rows",
        action="store_true",
        help="quarantine rows dated after their file arrived",
    )
    command(_rollback, warehouse).add_argument(
        "--since", required=True, type=datetime.fromisoformat
    )
    command(_stage, warehouse, prices, catalogue, header)
    command(_calendar, warehouse, period)

    stream = command(_stream, warehouse, catalogue, header, period, rules)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--every",
        help="keep running, and look for files this often, such as '1 minute'",
    )
    stream.add_argument("--files-per-batch", type=int)

    cut = command(_slice, period, header)
    cut.add_argument("dump", nargs="+", help="files, folders or patterns")
    cut.add_argument("--output", required=True)

    command(_run, warehouse).add_argument(
        "job", choices=JOBS, metavar="job", help=", ".join(JOBS)
    )
    command(_export, warehouse).add_argument("--output", required=True)

    shown = ArgumentParser(add_help=False, parents=[warehouse])
    shown.add_argument(
        "--output",
        help="save whole results as Parquet under this folder, instead of showing them",
    )
    shown.add_argument("--rows", type=int, default=50, help="how many rows to show")

    dated = ArgumentParser(add_help=False, parents=[shown])
    dated.add_argument(
        "--first-day", type=date.fromisoformat, help="only facts from this day on"
    )
    dated.add_argument(
        "--last-day", type=date.fromisoformat, help="only facts up to this day"
    )

    market = command(_market, dated)
    market.add_argument(
        "--product", nargs="+", help="only these products, in the means by category"
    )
    market.add_argument("--category", nargs="+", help="only these categories")
    market.add_argument(
        "--without-neighbourhood", nargs="+", type=int, default=[], metavar="CODE"
    )
    market.add_argument("--without-store", nargs="+", default=[], metavar="CODE")

    product = command(_product, dated)
    product.add_argument("name", help="the product's description, exactly")
    product.add_argument(
        "--lowest",
        action="store_true",
        help="each chain's lowest price instead of its highest",
    )
    product.add_argument(
        "--full-dates",
        action="store_true",
        help="one row per date instead of per day of the month",
    )

    command(_query, shown).add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    command(_sql, dated).add_argument("statement")
    command(_list)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gondola").setLevel(logging.INFO)
    try:
        options.action(options)
    except (BadInputError, PublishError, FileNotFoundError) as error:
        raise SystemExit(f"gondola: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(f"gondola: {error}") from error
