"""Pseudonymize a corpus by replacing personal data (PII) with consistent surrogates.

Replacement is format-preserving: a phone number becomes a phone number in the same format, and a
female name becomes another female name in the same script. A corpus-wide mapping assigns one surrogate
to each entity, so equal values stay equal. Collision checks ensure that distinct values stay
distinct and that no surrogate matches real personal data in the corpus.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from gondola.llm.columns import pack_row, unpack_row
from gondola.llm.entities import PII_PREFILTER_PATTERN, find_mentions
from gondola.llm.surrogates import generate_surrogate, match_original_format
from gondola.llm.words import sanitize_text
from gondola.sources.scratch import materialize, materialize_and_clean_up

_ENTITY_KEY = ["kind", "value"]
_MENTION_TYPE = pa.struct(
    [
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("kind", pa.string()),
        ("value", pa.string()),
    ]
)


def _detect_mentions_batch(texts: pa.Array) -> pa.Array:
    prefilter_mask = pc.match_substring_regex(texts, PII_PREFILTER_PATTERN).to_pylist()
    mentions = [
        find_mentions(texts[i].as_py()) if may_have_pii else []
        for i, may_have_pii in enumerate(prefilter_mask)
    ]
    return pa.array(mentions, pa.list_(_MENTION_TYPE))


def detect_mentions(text: Column) -> Column:
    """Detect PII mentions in a text, with offsets in code points."""
    detect_udf = F.arrow_udf(
        _detect_mentions_batch,
        "array<struct<start: int, end: int, kind: string, value: string>>",
    )
    # Mark the UDF nondeterministic to prevent predicate pushdown from running the detection twice.
    return detect_udf.asNondeterministic()(sanitize_text(text))


def _assign_unique_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    pending = materialize(entities.select(*_ENTITY_KEY).distinct())
    # Given names are permuted within a fixed list, so only their surrogates may match real values.
    reserved_values = pending.filter(F.col("kind") != "given_name")
    assignments = [
        reserved_values.select(
            "kind",
            F.lit(None).cast("string").alias("value"),
            F.col("value").alias("surrogate"),
        )
    ]
    surrogate_udf = F.udf(
        lambda kind, value, attempt: generate_surrogate(key, kind, value, attempt),
        "string",
        useArrow=True,
    )
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        "is_new", "value"
    )
    for attempt in count():
        existing = reduce(DataFrame.union, assignments).withColumn(
            "is_new", F.lit(False)
        )
        candidates = existing.union(
            pending.select(
                *_ENTITY_KEY, surrogate_udf(*_ENTITY_KEY, F.lit(attempt)), F.lit(True)
            )
        )
        checked = candidates.withColumn(
            "lost", F.row_number().over(collision_window) > 1
        ).filter("is_new")
        observation = Observation()
        checked = materialize(
            checked.observe(observation, F.bool_or("lost").alias("lost"))
        )
        assignments.append(
            checked.filter(~F.col("lost")).select(*_ENTITY_KEY, "surrogate")
        )
        pending = checked.filter("lost")
        if not observation.get["lost"]:
            return reduce(DataFrame.union, assignments[1:])


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Map each distinct ``kind`` and ``value`` to a unique ``surrogate``.

    Except for given names, a surrogate never matches a real value. On a collision, the smallest value
    keeps the candidate and the others retry. The mapping can reverse the pseudonymization, so
    protect it like the key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    return materialize_and_clean_up(
        entities.sparkSession, lambda: _assign_unique_surrogates(entities, key)
    )


def _apply_replacements(text: str, replacements: list[dict]) -> str:
    parts, cursor = [], 0
    for mention in replacements:
        original = text[mention["start"] : mention["end"]]
        parts += [
            text[cursor : mention["start"]],
            match_original_format(original, mention["kind"], mention["surrogate"]),
        ]
        cursor = mention["end"]
    return "".join(parts) + text[cursor:]


def _apply_replacements_batch(texts: pa.Array, replacements: pa.Array) -> pa.Array:
    return pa.array(
        (
            _apply_replacements(text.as_py(), spans.as_py())
            for text, spans in zip(texts, replacements)
        ),
        texts.type,
    )


def replace_personal_data(
    documents: DataFrame, key: bytes, text_column: str = "text"
) -> DataFrame:
    """Replace the PII in each text with surrogates and add ``n_replaced``, overwriting any column with that name.

    Detects email and IP addresses, phone, card, bank account and social security numbers, secrets,
    and names that follow a title or start with a common given name. The output is deterministic for a
    given key and corpus. Rows without PII, including null and empty texts, pass through unchanged and are
    never shuffled. No id is required, so duplicate rows are treated alike. Long texts are scanned in full.

    Affected rows are written to the scratch folder in plaintext, so run this in a ``scratch_scope``.
    """
    text = F.col("row")[text_column]
    rows = documents.select(pack_row()).withColumn("mentions", detect_mentions(text))
    mention_count = F.size("mentions").cast("long")
    pii_rows = materialize(
        rows.filter(mention_count > 0).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )

    mentions = pii_rows.select("number", F.inline("mentions"))
    replacement = F.struct("start", "end", "kind", "surrogate")
    replacements = mentions.join(assign_surrogates(mentions, key), _ENTITY_KEY).groupBy(
        "number"
    )
    replacements = replacements.agg(
        F.sort_array(F.collect_list(replacement)).alias("replacements")
    )
    replaced_text = F.arrow_udf(_apply_replacements_batch, "string")(
        sanitize_text(text), "replacements"
    )
    pseudonymized = pii_rows.join(replacements, "number")
    pseudonymized = pseudonymized.select(
        *unpack_row(
            documents.columns, {text_column: replaced_text, "n_replaced": mention_count}
        )
    )
    return (
        rows.filter(mention_count == 0)
        .select(*unpack_row(documents.columns, {"n_replaced": mention_count}))
        .union(pseudonymized)
    )
