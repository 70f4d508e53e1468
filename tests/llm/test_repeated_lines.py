import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from gondola.llm.line_runs import LINE_HASH, LineRuns
from gondola.llm.repeated_lines import drop_repeated_lines, drop_seen_lines
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def brute_force_deduplicate_lines(rows: list[tuple]) -> list[tuple]:
    """Drop lines first seen under another doc_id, unless the normalized line is shorter than 10 characters."""
    first_doc_id_by_key, result = {}, []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_id_by_key.setdefault(key, doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(result)


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_case_rows_match_brute_force_for_any_batch_count(spark, batches):
    many_lines = [f"line number {i}" for i in range(30_000)]
    rows = [
        (
            -(2**62),
            "Ten chars!\nnine char\nTen chars!\n\nÉtoile du nord\n" + "\U0001f600" * 9,
        ),
        (1, None),
        (2, ""),
        (
            3,
            " \tTEN CHARS!\r\nnine char\n\nétoile du nord\n\xa0Ten chars!\n"
            + "\U0001f600" * 9
            + "\n",
        ),
        (4, "ten chars!"),
        *[(5, "a repeated row\nten chars!")] * 2,
        (5, "ten chars!\nanother text of that id\na repeated row"),
        (6, "\n".join(many_lines[::2])),
        (2**62 + 1, "\n".join(many_lines)),
        (None, "a repeated row\nonly without an id"),
        (None, "only without an id"),
    ]
    actual = drop_repeated_lines(
        with_conflicting_columns(make_df(spark, rows[::-1], DOCUMENTS_SCHEMA)),
        batches=batches,
    )
    assert collect_sorted(actual, *RESULT_COLUMNS) == brute_force_deduplicate_lines(
        rows
    )
    assert [
        actual.first()[name] for name in CONFLICTING_COLUMN_NAMES
    ] == CONFLICTING_COLUMN_NAMES
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(actual))


def test_incremental_deduplication_compacts_runs_and_handles_restarts_and_replays(
    spark, tmp_path, as_if_large
):
    rng, runs_dir = Random(1), str(tmp_path / "runs")
    rows = [
        (doc_id, "\n".join(f"shared line {rng.randrange(300)}" for _ in range(6)))
        for doc_id in range(100)
    ]
    actual = []
    for batch_id in range(5):
        documents = make_df(
            spark, rows[20 * batch_id : 20 * batch_id + 20], DOCUMENTS_SCHEMA
        )
        actual += collect_sorted(
            drop_seen_lines(
                documents, LineRuns(spark, runs_dir, fanout=2, buckets=3), batch_id
            ),
            *RESULT_COLUMNS,
        )
    assert actual == brute_force_deduplicate_lines(rows)

    (tmp_path / "runs" / "batches-5-5-buckets-3-unfinished").mkdir()
    runs = LineRuns(spark, runs_dir, fanout=2)
    assert (
        collect_sorted(drop_seen_lines(documents, runs, 4), *RESULT_COLUMNS)
        == actual[80:]
    )
    assert [(run.first, run.last, run.buckets) for run in runs.runs()] == [
        (0, 3, 3),
        (4, 4, 3),
    ]
    assert len(runs.unused_folders()) == 7
    with pytest.raises(ValueError, match="out of turn"):
        drop_seen_lines(documents, runs, 6)

    compacted_run, latest_run = runs.runs()
    for bucket_file in Path(compacted_run.folder.removeprefix("file:")).glob(
        "*.parquet"
    ):
        hashes = pq.read_table(bucket_file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
    join_plan = get_physical_plan(
        runs.read(latest_run).join(runs.read(compacted_run), LINE_HASH, "left_anti")
    )
    assert "SortMergeJoin" in join_plan and "Exchange" not in join_plan


def test_empty_table(spark):
    assert drop_repeated_lines(make_df(spark, [], DOCUMENTS_SCHEMA)).count() == 0
