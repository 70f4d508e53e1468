"""Assemble WARC records into one nested row per capture.

Crawlers link the records of a fetch with ``WARC-Concurrent-To``, but the direction varies: a
request may reference its response or vice versa, and metadata may reference either. Related
records may also be in different files, so they are joined by id rather than by position.

Both public functions scan their input several times. Materialize it first, with only the columns you need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.sources.scratch import materialize

_RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")


def _filter_by_record_type(records: DataFrame, *record_types: str) -> DataFrame:
    return records.filter(F.col("record_type").isin(*record_types))


def _find_candidate_captures(records: DataFrame) -> DataFrame:
    """Return candidate (``member``, ``capture``) id pairs for records linked directly or through a request."""
    references = records.select(
        "record_id", F.explode("concurrent_to").alias("other")
    ).dropna()
    links = materialize(
        references.union(references.select("other", "record_id")).distinct()
    ).toDF("member", "capture")
    responses = _filter_by_record_type(records, *_RESPONSE_RECORD_TYPES).select(
        F.col("record_id").alias("capture")
    )
    requests = _filter_by_record_type(records, "request").select(
        F.col("record_id").alias("member")
    )
    matched_requests = links.join(requests.distinct(), "member").join(
        responses.distinct(), "capture"
    )
    # Keep one response per request so that the second-hop join cannot fan out.
    matched_requests = materialize(
        matched_requests.groupBy(F.col("member").alias("request")).agg(
            F.min("capture").alias("capture")
        )
    )
    return links.union(
        links.toDF("member", "request")
        .join(matched_requests, "request")
        .select("member", "capture")
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row of ``response``, ``request`` and ``metadata`` per response, revisit or resource record.

    Each record is a struct of all input columns, which must include ``record_id``, ``record_type`` and
    ``concurrent_to``. ``metadata`` is a possibly empty array sorted by id. ``request`` is the linked
    request with the smallest id, or null if there is none. Duplicate responses each produce a row,
    while request and metadata records are deduplicated by id. Records not linked to any response
    are dropped, and a response with a null id gets no request or metadata.
    """
    related = _filter_by_record_type(records, "request", "metadata").select(
        F.struct("*").alias("record")
    )
    related = related.groupBy(F.col("record.record_id").alias("member")).agg(
        F.first("record").alias("record")
    )
    matched = _find_candidate_captures(records).distinct().join(related, "member")
    related_by_capture = materialize(
        matched.groupBy("capture").agg(F.collect_list("record").alias("companions"))
    )

    def compare_by_id(left: Column, right: Column) -> Column:
        return (left.record_id > right.record_id).cast("int") - (
            left.record_id < right.record_id
        ).cast("int")

    def get_related_records(record_type: str) -> Column:
        filtered = F.filter(
            F.coalesce("companions", F.array()),
            lambda record: record.record_type == record_type,
        )
        return F.array_sort(filtered, compare_by_id)

    responses = _filter_by_record_type(records, *_RESPONSE_RECORD_TYPES).select(
        F.struct("*").alias("response")
    )
    joined = responses.join(
        related_by_capture, F.col("response.record_id") == F.col("capture"), "left"
    )
    request = F.get(get_related_records("request"), 0)
    metadata = get_related_records("metadata")
    return joined.select(
        "response", request.alias("request"), metadata.alias("metadata")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column with the capture each revisit ``refers_to``, or null if it is not in ``captures``."""
    is_revisit = F.col("response.record_type") == "revisit"
    revisits = captures.filter(is_revisit)
    non_revisits = captures.filter(~is_revisit)
    referenced_ids = materialize(
        revisits.select(F.col("response.refers_to").alias("wanted")).dropna().distinct()
    )
    originals = non_revisits.select(
        F.col("response.record_id").alias("wanted"), F.struct("*").alias("original")
    )
    originals = (
        originals.join(referenced_ids, "wanted")
        .groupBy("wanted")
        .agg(F.first("original").alias("original"))
    )
    resolved = revisits.join(
        materialize(originals), F.col("response.refers_to") == F.col("wanted"), "left"
    )
    return resolved.drop("wanted").unionByName(non_revisits, allowMissingColumns=True)
