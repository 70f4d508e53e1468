"""Cross-document line deduplication, for boilerplate such as menus, footers and licence notices.

Lines are compared by a 128-bit hash of their *key*: the line with ASCII whitespace trimmed and A-Z
lowercased. Only hashes and line numbers pass through ``LineRuns``; each text is shuffled at most
once, to join it with the line numbers to drop. This module uses only built-in Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.columns import quoted_col, pack_row, unpack_row
from gondola.llm.line_runs import LINE_HASH, LineRuns
from gondola.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    new_scratch_path,
)

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pack each row into a struct, keyed by ``id`` and a text hash (``variant``) because ids may not be unique."""
    rows = documents.select(
        quoted_col(id_column).cast("long"),
        F.xxhash64(quoted_col(text_column)),
        pack_row(),
    )
    return rows.toDF("id", "variant", "row")


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _hash_lines(rows: DataFrame, text_column: str, min_length: int) -> DataFrame:
    lines = rows.select(
        "id",
        "variant",
        F.posexplode(_split_lines(F.col("row")[text_column])).alias("number", "line"),
    )
    stripped = F.btrim("line", F.lit(_WHITE_SPACE))
    keyed_lines = lines.filter(F.length(stripped) >= min_length)
    keyed_lines = keyed_lines.withColumn(
        "key", F.translate(stripped, _CAPITALS, _CAPITALS.lower())
    )
    hash_columns = (
        F.xxhash64(F.lit(seed), "key").alias(name)
        for seed, name in enumerate(LINE_HASH)
    )
    return keyed_lines.select("id", "variant", "number", *hash_columns)


def _find_duplicate_lines(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each text's line numbers to drop (``lost``). The join key includes the id to avoid skew on common lines."""
    owner_key = F.struct(*LINE_HASH, F.col("owner").alias("id")).alias("owned")
    duplicates = lines.join(
        owners.select(owner_key),
        F.struct(*LINE_HASH, "id") == F.col("owned"),
        "left_anti",
    )
    return duplicates.groupBy(F.struct("id", "variant").alias("loser")).agg(
        F.collect_set("number").alias("lost")
    )


def _remove_lines(
    rows: DataFrame, duplicates: DataFrame, text_column: str
) -> DataFrame:
    text = F.col("row")[text_column]
    lines = F.col("lines")
    joined = rows.join(duplicates, F.struct("id", "variant") == F.col("loser"), "left")
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "lost")
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    output_columns = {
        text_column: F.when(F.col("lost").isNull(), text).otherwise(deduplicated_text),
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.array_size("lost"), F.lit(0)).cast("long"),
    }
    column_names = rows.schema["row"].dataType.names
    return joined.withColumn("lines", _split_lines(text)).select(
        *unpack_row(column_names, output_columns)
    )


def drop_seen_lines(
    documents: DataFrame,
    runs: LineRuns,
    batch_id: int,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply ``drop_repeated_lines`` incrementally to a new batch, with previously seen lines stored in ``runs``.

    Earlier batches take precedence regardless of document id. This can be called from ``foreachBatch``
    with the streaming batch id: replaying the last batch returns the same rows.
    """
    rows = _rows(documents, id_column, text_column)

    def find_duplicates() -> DataFrame:
        lines = materialize(_hash_lines(rows, text_column, min_length))
        return _find_duplicate_lines(lines, runs.add(batch_id, lines))

    return _remove_lines(
        rows,
        materialize_and_clean_up(documents.sparkSession, find_duplicates),
        text_column,
    )


def drop_repeated_lines(
    documents: DataFrame,
    min_length: int = 10,
    batches: int = 3,
    fanout: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines whose key has at least ``min_length`` code points, keeping each in its smallest-id document.

    Returns every row with its deduplicated text, ``n_lines`` (original count) and ``n_dropped``, which
    overwrite columns of the same names. The corpus is added to a new ``LineRuns`` in ``batches``
    id ranges, which bounds the size of each step without affecting the result.

    A null or empty text counts as one empty line and is unchanged. A text with all lines dropped becomes
    empty. Duplicates within the owning document are kept. Rows with the same id count as one document,
    as do all rows with a null id, which sort last. Long texts are not truncated.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    spark = documents.sparkSession
    rows = _rows(documents, id_column, text_column)

    def find_duplicates() -> DataFrame:
        quantiles = [(batch_id + 1) / batches for batch_id in range(batches)]
        upper_bounds = (
            rows.agg(F.percentile_approx("id", quantiles, 100)).first()[0] or []
        )[:-1]
        above_bound_flags = (
            F.when(F.col("id") <= bound, 0).otherwise(1) for bound in upper_bounds
        )
        lines = _hash_lines(rows, text_column, min_length).withColumn(
            "batch", sum(above_bound_flags, F.lit(0))
        )
        lines = materialize(lines, partition_by=["batch"])
        runs = LineRuns(spark, new_scratch_path(spark, "line-runs"), fanout)
        owners = [
            runs.add(batch_id, lines.filter(F.col("batch") == batch_id))
            for batch_id in range(len(upper_bounds) + 1)
        ]
        return _find_duplicate_lines(lines, reduce(DataFrame.union, owners))

    return _remove_lines(
        rows, materialize_and_clean_up(spark, find_duplicates), text_column
    )
