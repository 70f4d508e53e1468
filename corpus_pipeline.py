"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the ``documents`` schema. Each output is materialized to Parquet and read back,
so losing an executor never requires recomputing more than one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm.bottom_k import SimilaritySettings
from gondola.llm.columns import pack_row, unpack_row
from gondola.llm.mixing import assign_cyclic_weights, mix
from gondola.llm.near_duplicates import drop_near_duplicates
from gondola.llm.packing import pack_documents
from gondola.llm.queries import (
    DECISION_SCORE,
    END_OF_DOCUMENT_ID,
    SOURCE_WEIGHTS,
    read_table,
    train_toxicity_model,
    load_word_encoder,
)
from gondola.llm.repeated_lines import drop_repeated_lines
from gondola.llm.words import limit_arrow_batches, word_count
from gondola.sources.scratch import materialize_and_clean_up, release_shuffles


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on confirmed toxic documents and filter out the documents it flags."""
    limit_arrow_batches(spark)
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) < DECISION_SCORE)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in the first document that contains it, and recompute ``n_chars``."""
    deduplicated = drop_repeated_lines(
        docs.select("doc_id", "text", pack_row().dropFields("text").alias("rest"))
    )
    packed_rows = deduplicated.select(
        F.col("rest").withField("text", F.col("text")).alias("row")
    )
    return packed_rows.select(
        *unpack_row(docs.columns, {"n_chars": F.length("row.text").cast("long")})
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, linked by 80% overlap of five-word shingles."""
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source's share of words matches its weight. Upsampled copies keep their ``doc_id``."""
    return mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), word_count(F.col("text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences: one row per document segment, with token IDs and their checksum."""
    limit_arrow_batches(spark)
    segments = pack_documents(
        docs, load_word_encoder(spark), END_OF_DOCUMENT_ID, sequence_length=2048
    )
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` in order on the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
        release_shuffles(spark)
    return docs
