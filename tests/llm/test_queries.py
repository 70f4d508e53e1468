"""Tests for the predefined corpus queries and the corpus pipeline, using sample and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gondola.llm import queries, sql
from gondola.sources.scratch import materialize
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, make_df, collect_sorted, get_sample_dir

TABLES = ("documents", "labels", "pages", "embeddings")
REFERENCE_SQL = {
    queries.near_duplicate_documents: sql.NEAR_DUPLICATE_DOCUMENTS,
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES,
    queries.near_duplicate_embeddings: sql.NEAR_DUPLICATE_EMBEDDINGS,
}


def write_modified_sample(output_dir: Path, transform) -> str:
    for name in TABLES:
        pq.write_table(
            transform(pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def with_copies_and_nulls(tmp_path_factory):
    """Write the sample tables plus duplicate rows with new IDs. A third of the duplicates have one null column."""

    def append_duplicates(table: pa.Table) -> pa.Table:
        id_column, *value_columns = table.column_names
        rows = [
            {**row, id_column: 10_000 + i}
            for i, row in enumerate(table[:15].to_pylist() * 2)
        ]
        for i, row in enumerate(rows[:10]):
            row[value_columns[i % len(value_columns)]] = None
        return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])

    return write_modified_sample(tmp_path_factory.mktemp("corpus"), append_duplicates)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, with_copies_and_nulls, query):
    assert_matches_sql(
        query(spark, with_copies_and_nulls), REFERENCE_SQL[query], with_copies_and_nulls
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_modified_sample(tmp_path, lambda table: table[:0])
    jobs = [
        queries.source_mix,
        queries.archived_pages,
        queries.quality_scores,
        queries.toxicity_scores,
    ]
    jobs += [queries.nearest_neighbours, corpus_pipeline.run]
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(lambda job: job(spark, data_dir).collect(), jobs)) == [
            []
        ] * len(jobs)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, tmp_path, query, label, folds, fold
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    labels = pq.read_table(f"{get_sample_dir('sf0.1')}/labels.parquet").to_pylist()
    flipped_labels = [
        {**row, label: row[label] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{get_sample_dir('sf0.1')}/documents.parquet"
    )

    scored = collect_sorted(query(spark, get_sample_dir("sf0.1")))
    assert scored == collect_sorted(query(spark, str(tmp_path)))
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in scored
    )
    predictions = {row[0]: row[3] for row in scored}
    is_correct = [
        predictions[row["doc_id"]] == row[label]
        for row in labels
        if is_held_out(row["doc_id"])
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_each_pipeline_stage_applies_its_transformation(spark, with_copies_and_nulls):
    sample = queries.read_table(spark, with_copies_and_nulls, "documents")
    long_line = " ".join(f"word{i}" for i in range(5_000))
    # Synthetic documents: one toxic text, two near-duplicates with no line in common, and two that share a line.
    texts = ["idiot scum moron stupid trash loser " * 9, long_line, long_line + " more"]
    texts += ["own\nshared footer", "shared footer"]
    synthetic_rows = [
        (20_000 + i, text, "en", "src0", len(text)) for i, text in enumerate(texts)
    ]
    synthetic_rows += [(None, "", None, None, None)] * 2
    stage_dfs = [
        with_conflicting_columns(
            sample.union(make_df(spark, synthetic_rows, sample.schema))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1], with_copies_and_nulls))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    input_rows, non_toxic, line_deduped, near_deduped, mixed = (
        collect_sorted(df, "doc_id", "text", "n_chars") for df in stage_dfs[:-1]
    )
    assert 0.75 * len(input_rows) < len(non_toxic) and [
        row[0] for row in non_toxic[-4:]
    ] == [20_001, 20_002, 20_003, 20_004]
    assert non_toxic[-5][0] != 20_000
    assert len(line_deduped) == len(non_toxic) and line_deduped[-2:] == [
        non_toxic[-2],
        (20_004, "", 0),
    ]
    assert [row[0] for row in near_deduped[-3:]] == [20_001, 20_003, 20_004]
    assert set(mixed) < set(near_deduped) and len(set(mixed)) < len(mixed)
    assert collect_sorted(stage_dfs[-1].filter("start = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]
