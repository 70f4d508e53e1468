"""Tests that load optimizations which avoid scans and shuffles preserve results. All rows are synthetic."""

from pyspark.sql import functions as F
from gondola.operators.joins import Lookup, join_lookups, prune_lookup
from gondola.operators.sizing import fits_broadcast, coalesce_small_scan
from gondola.plans.members import scan_survey, extract_member_candidates
from gondola.sources.scratch import materialize
from tests.support import SURVEY_ROW, collect_sorted, make_staged_survey_df


def test_single_scan_matches_per_dimension_extraction(spark):
    overrides = [
        {},
        {},
        {"descricao_bairro": None},
        {"codigo_estabelecimento": "4.0"},
        dict.fromkeys(SURVEY_ROW),
    ]
    staged_df = materialize(make_staged_survey_df(spark, *overrides))
    candidates, row_count = scan_survey(staged_df)
    assert row_count == 5
    assert [collect_sorted(candidate.members) for candidate in candidates] == [
        collect_sorted(candidate.members)
        for candidate in extract_member_candidates(staged_df)
    ]
    assert all(
        set(candidate.members.inputFiles()).isdisjoint(staged_df.inputFiles())
        for candidate in candidates
    )


def test_empty_survey_yields_no_member_candidates(spark):
    candidates, row_count = scan_survey(make_staged_survey_df(spark))
    assert row_count == 0 and all(
        candidate.members.isEmpty() for candidate in candidates
    )


def test_large_lookup_is_pruned_to_fit_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    lookup_df = materialize(spark.range(50_000).withColumn("twice", F.col("id") * 2))
    df = spark.range(49_998, 50_001)
    pruned_lookup = prune_lookup(Lookup(lookup_df, ["id"], "left"), df)
    assert fits_broadcast(pruned_lookup.table) and not fits_broadcast(lookup_df)
    assert collect_sorted(join_lookups(df, [pruned_lookup])) == [
        (49_998, 99_996),
        (49_999, 99_998),
        (50_000, None),
    ]


def test_only_small_scans_are_coalesced(spark):
    small_df, large_df = (
        materialize(spark.range(0, size, 1, 4).select(F.xxhash64("id").alias("id")))
        for size in (8, 10**5)
    )
    assert coalesce_small_scan(small_df).rdd.getNumPartitions() == 1
    assert coalesce_small_scan(large_df) is large_df
