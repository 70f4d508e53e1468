"""Compact the small files produced by frequent loads."""

from __future__ import annotations

from collections import Counter
from datetime import date

from gondola.schemas import STAR_TABLES
from gondola.sources.table import Table
from gondola.warehouse import Warehouse


def compact(table: Table) -> None:
    """Rewrite data fragmented across multiple directories into evenly sized files, without changing any rows.

    For tables partitioned by month, partitions already in a single directory are skipped,
    and rows imported from a plain Parquet file are moved into their month partitions.
    """
    dir_counts = Counter(table.manifest().parts.values())
    if not table.month_of:
        if dir_counts.total() > 1:
            table.replace(table.read().hint("rebalance"))
        return
    fragmented_months = {
        date.fromisoformat(f"{month}-01")
        for month, count in dir_counts.items()
        if month and count > 1
    }
    if None in dir_counts:
        table.replace(table.read().hint("rebalance", table.month_of))
    elif fragmented_months:
        table.rewrite_months(
            fragmented_months, lambda df: df.hint("rebalance", table.month_of)
        )


def compact_star(warehouse: Warehouse) -> None:
    """Compact the dimension and fact tables. Like any writer, this must not run concurrently with a load."""
    for table_name in STAR_TABLES:
        compact(warehouse.table(table_name))
