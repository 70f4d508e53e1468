"""Synthetic text generators and brute-force reference implementations for the tests."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()

# Column names that the operators use internally, plus some that need escaping.
CONFLICTING_COLUMN_NAMES = "id row variant size value label lines lost number position tokens part a.b c`d".split()


def words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    return " ".join(
        word + ("." if random.random() < 0.1 else "") for word in words(random, count)
    )


def replace_random_words(random: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    for index, word in zip(
        random.sample(range(len(tokens)), num_edits), words(random, num_edits)
    ):
        tokens[index] = word
    return " ".join(tokens)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def reference_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
