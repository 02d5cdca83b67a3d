"""Reconstructs completed downloads from recorded search responses.

A download, or *pull*, starts at offset 0 and advances by the number of issues received, until a
page is empty or the reported total is reached. The input may also contain retries and orphan pages,
so pagination is replayed over the small page headers, and only issues on reachable pages are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    posexplode_outer,
)

from ticketloom.errors import require_columns
from ticketloom.functions.variants import integer_value, with_json_object
from ticketloom.ordering import group_size_bound
from ticketloom.runtime import TaskLimits, materialize, spill

# The response fields to parse. Counting issues works with any cheap element type.
HEADER_SCHEMA = "struct<total: variant, issues: array<boolean>>"
ISSUES_SCHEMA = (
    "struct<total: variant, issues: array<struct<key: string, fields: variant>>>"
)

_HEADER_COLUMNS = ("pull_id", "start_at", "page_id", "issues", "state")


@dataclass(frozen=True)
class Download:
    """The status of every pull, and the issues from completed pulls.

    ``issues`` contains ``pull_id``, ``issue_offset``, ``page_id``, ``issue_key`` and the columns
    extracted from the issue fields.
    """

    pulls: DataFrame
    issues: DataFrame
    issue_count: int

    @property
    def failed_pulls(self) -> DataFrame:
        """The incomplete pulls, with the failure reason and the offset to restart from."""
        return self.pulls.where("outcome != 'complete'")


def page_headers(pages: DataFrame) -> DataFrame:
    """Extract each response's issue count (``issues``) and the resulting pull ``state``."""
    return _parse_pages(pages, HEADER_SCHEMA).select(*_HEADER_COLUMNS)


def replay_pagination(headers: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Return the latest attempt per offset, with an ``attempts`` count and an ``on_path`` flag.

    Args:
        max_pages: Upper bound on the number of pages per pull. Computed if not provided.
    """
    latest = (
        headers.groupBy("pull_id", "start_at")
        .agg(
            expr("max(struct(page_id, issues, state)) AS page"),
            count("*").alias("attempts"),
        )
        .select("pull_id", "start_at", "page.*", "attempts")
    )
    row_limit = TaskLimits.of(headers.sparkSession).window_rows
    if max_pages is None or max_pages > row_limit:
        materialized = materialize(latest)
        latest = materialized.frame
        max_pages = group_size_bound(materialized, ["pull_id"])
    if max_pages <= row_limit:
        return _mark_reachable_steps(latest.withColumn("origin", lit(0))).drop("origin")
    return _mark_reachable_steps_by_segment(latest, row_limit)


def summarise_pulls(steps: DataFrame) -> DataFrame:
    """Aggregate ``replay_pagination`` output into each pull's outcome, progress and attempts."""
    last_state = "max_by(state, start_at) FILTER (WHERE on_path)"
    return steps.groupBy("pull_id").agg(
        expr(f"coalesce(nullif({last_state}, 'more'), 'missing_page') AS outcome"),
        expr("count_if(on_path AND state IN ('more', 'complete')) AS pages_read"),
        expr("sum(if(on_path, issues, 0)) AS next_offset"),
        expr("sum(attempts) AS attempts"),
    )


def unpack_pages(
    pages: DataFrame, extract_fields: Callable[[DataFrame], DataFrame]
) -> Download:
    """Replay all pulls and extract the issues from completed ones, without deduplicating keys.

    Each body is parsed once. The issues are spilled to Parquet with their page headers, so the
    replay scans only the header columns.

    Args:
        extract_fields: Row-wise transform from the variant column ``fields`` to the output columns.
    """
    elements = posexplode_outer("json.issues").alias("place", "issue")
    exploded = _parse_pages(pages, ISSUES_SCHEMA).select(*_HEADER_COLUMNS, elements)
    exploded = exploded.selectExpr(
        *_HEADER_COLUMNS, "place", "issue.key AS issue_key", "issue.fields"
    )
    is_first_in_page = expr("place IS NULL OR place = 0")
    spilled = spill(extract_fields(exploded), pages=count_if(is_first_in_page))

    headers = spilled.frame.where(is_first_in_page).select(*_HEADER_COLUMNS)
    steps = materialize(replay_pagination(headers, spilled.metrics["pages"])).frame
    completed_pulls = steps.where("on_path AND state = 'complete'")
    valid_pages = steps.where("on_path AND issues > 0").join(
        completed_pulls, "pull_id", "left_semi"
    )
    valid_pages = materialize(
        valid_pages.select("pull_id", "page_id", "issues"), issues=F.sum("issues")
    )
    issue_columns = [
        name
        for name in spilled.frame.columns
        if name not in (*_HEADER_COLUMNS, "place")
    ]
    issues = spilled.frame.join(
        valid_pages.lookup(), ["pull_id", "page_id"], "left_semi"
    ).select(
        "pull_id", expr("start_at + place AS issue_offset"), "page_id", *issue_columns
    )
    return Download(summarise_pulls(steps), issues, valid_pages.metrics["issues"] or 0)


def _parse_pages(pages: DataFrame, schema: str) -> DataFrame:
    require_columns(
        pages, "the responses", "pull_id", "page_id", "start_at", "http_status", "body"
    )
    parsed = with_json_object(
        pages, "json", "if(http_status < 400, body, NULL)", schema
    )
    state_sql = """
        CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
             WHEN json IS NULL THEN 'bad_body'
             WHEN issues = 0 OR start_at + issues >= total THEN 'complete'
             ELSE 'more' END"""
    count_columns = {
        "issues": expr("coalesce(array_size(json.issues), 0L)"),
        "total": expr(integer_value("json.total")),
    }
    return parsed.withColumns(count_columns).withColumn("state", expr(state_sql))


def _mark_reachable_steps(steps: DataFrame) -> DataFrame:
    """Flag steps reachable from each ``origin``. Offsets only increase, so one pass is enough."""

    def mark_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = expected_offset = None
        for batch in batches:
            columns, on_path = ("pull_id", "origin", "start_at", "issues", "state"), []
            for pull_id, origin, offset, issue_count, state in zip(
                *(batch[c].to_pylist() for c in columns)
            ):
                if (pull_id, origin) != current_group:
                    current_group = (pull_id, origin)
                    expected_offset = origin
                on_path.append(offset == expected_offset)
                if offset == expected_offset:
                    expected_offset = offset + issue_count if state == "more" else None
            yield batch.append_column("on_path", pa.array(on_path, pa.bool_()))

    sorted_steps = steps.repartition("pull_id", "origin")
    sorted_steps = sorted_steps.sortWithinPartitions("pull_id", "origin", "start_at")
    return sorted_steps.mapInArrow(
        mark_partition, steps.schema.toNullable().add("on_path", "boolean")
    )


def _mark_reachable_steps_by_segment(steps: DataFrame, segment_size: int) -> DataFrame:
    """Flag the reachable steps of a very long pull in parallel.

    Each segment of offsets is traversed from every possible entry offset. Each traversal is then
    aggregated into a single step for a second, much smaller traversal across segments.
    """
    steps = steps.withColumn("stretch", expr(f"start_at div {segment_size}"))
    entry_offsets = (
        steps.selectExpr(
            "pull_id", "stretch", "explode(array(0L, start_at + issues)) AS origin"
        )
        .where(f"origin = 0 OR origin div {segment_size} > stretch")
        .selectExpr("pull_id", f"origin div {segment_size} AS stretch", "origin")
        .distinct()
    )
    segment_paths = materialize(
        _mark_reachable_steps(steps.join(entry_offsets, ["pull_id", "stretch"])).where(
            "on_path"
        )
    ).frame
    segment_steps = segment_paths.groupBy(
        "pull_id", col("origin").alias("entered_at")
    ).agg(F.sum("issues").alias("issues"), max_by("state", "start_at").alias("state"))
    reachable = _mark_reachable_steps(
        segment_steps.selectExpr("*", "entered_at AS start_at", "0 AS origin")
    )
    reachable = reachable.where("on_path").selectExpr("pull_id", "entered_at AS origin")
    path = segment_paths.join(reachable, ["pull_id", "origin"]).select(
        "pull_id", "start_at", "on_path"
    )
    return (
        steps.join(path, ["pull_id", "start_at"], "left").fillna(False).drop("stretch")
    )
