"""Predefined corpus jobs over a directory with ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

import math
import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.llm.bottom_k import SimilaritySettings
from gondola.llm.cap_filters import CapSettings
from gondola.llm.mixing import assign_cyclic_weights, plan_mix
from gondola.llm.near_duplicates import find_near_duplicate_groups
from gondola.llm.packing import pack_documents
from gondola.llm.personal_data import replace_personal_data
from gondola.llm.prefix_forest import PrefixForest
from gondola.llm.quality import fit_ranker, preferences_from_labels, score_quality
from gondola.llm.repeated_lines import drop_repeated_lines
from gondola.llm.similar_vectors import find_similar_vector_groups
from gondola.llm.tokens import Encoder
from gondola.llm.toxicity import ToxicityModel, fit_toxicity
from gondola.llm.training import in_fold
from gondola.llm.warc_captures import assemble_captures, resolve_revisits
from gondola.llm.warc_files import (
    PAGE_ID_FIELD,
    payload_digest,
    read_records,
    write_archives,
)
from gondola.llm.words import word_count
from gondola.sources.scratch import (
    materialize,
    materialize_and_clean_up,
    new_scratch_path,
)

# Scores at or above this threshold are classified as positive.
DECISION_SCORE = 0.3
SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT_ID = 1
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.gondola.surrogates.secret"

_QUALITY_TEST_FOLD = {"folds": 5, "fold": 0}
_TOXICITY_TEST_FOLD = {"folds": 4, "fold": 2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoder:
    """Load the lowercasing word-level BPE tokenizer from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return Encoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        by_word=True,
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the positive labels outside the test fold. Negative training labels only inform the class prior."""
    train_labels = labels.filter(~in_fold(F.col("doc_id"), **_TOXICITY_TEST_FOLD))
    prior = train_labels.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(
        documents, train_labels.filter(F.col("toxic") == 1).select("doc_id"), prior
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% Jaccard similarity of two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=2, percent=80),
    )


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count.

    If ``SURROGATE_KEY_SETTING`` is unset, this uses a publicly known key that is only suitable for
    testing: anyone could use it to verify a guess of an original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "for trials only").encode()
    return replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with cyclic source weights 1, 2, 3 and at most three copies."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    plan = plan_mix(
        sizes,
        assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        F.col("size"),
        share=1.0,
        max_copies=3,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, and read back a summary."""

    def round_trip() -> DataFrame:
        archive_dir = new_scratch_path(spark, "archives")
        write_archives(
            read_table(spark, data_dir, "pages"),
            archive_dir,
            datetime.now(UTC),
            min_revisit_bytes=0,
        )
        records = read_records(spark, archive_dir).select(
            "record_id",
            "record_type",
            "concurrent_to",
            "refers_to",
            F.col("fields")[PAGE_ID_FIELD].cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            payload_digest(
                F.when(F.col("record_type") == "response", F.col("payload"))
            ).alias("payload_digest"),
        )
        captures = resolve_revisits(
            materialize(assemble_captures(materialize(records)))
        )
        resolved_response = F.coalesce("original.response", "response")
        return captures.select(
            F.get("metadata.page_id", 0).alias("page_id"),
            resolved_response["payload_bytes"].alias("payload_bytes"),
            resolved_response["payload_digest"].alias("payload_digest"),
            "response.record_type",
            F.get("original.metadata.page_id", 0).alias("refers_to"),
        )

    return materialize_and_clean_up(spark, round_trip)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in documents with smaller ids, and return line counts and a hash of each remaining text."""
    documents = drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_length=10
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return documents.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and group, linking same-label vectors with cosine similarity >= 0.93."""
    return find_similar_vector_groups(
        read_table(spark, data_dir, "embeddings"), CapSettings(min_cosine=0.93), "label"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    documents = read_table(spark, data_dir, "documents")
    chunks = pack_documents(
        documents, load_word_encoder(spark), END_OF_DOCUMENT_ID, sequence_length=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on 80% of the labels and approximately matching their rejection rate."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), **_QUALITY_TEST_FOLD)
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
        .filter(~held_out)
    )
    num_labels, num_negative = labels.agg(
        F.count("*"), F.count_if(F.col("quality") == 0)
    ).first()
    reject_share = num_negative / max(num_labels, 1)
    standard_error = math.sqrt(reject_share * (1 - reject_share) / max(num_labels, 1))
    ranker = fit_ranker(documents, preferences_from_labels(labels))
    scored = score_quality(
        documents,
        ranker,
        reject_share,
        leeway=3 * standard_error,
        pass_score=DECISION_SCORE,
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.col("passes").cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on 75% of the toxic labels."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), **_TOXICITY_TEST_FOLD)
    model = train_toxicity_model(documents, read_table(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_SCORE).cast("int")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PrefixForest(vectors).search(vectors.filter(F.col("vec_id") % 50 == 0), k=5)
