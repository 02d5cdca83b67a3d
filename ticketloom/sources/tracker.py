"""Downloads saved searches from a live tracker, running the requests on the executors."""

from __future__ import annotations

import http.client
import json
import os
import urllib.parse
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    expr,
    least,
    lit,
    now,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ticketloom.errors import DownloadFailed, require_columns
from ticketloom.ordering import number_rows
from ticketloom.runtime import lookup, materialize
from ticketloom.schemas import SCHEMAS, FieldIds
from ticketloom.sinks.editions import Table

PAGE_SIZE = 1000

# Takes the parameters of one search request and returns the HTTP status and the body. Raises
# OSError or HTTPException if a complete response is not received.
Transport = Callable[[Mapping[str, object]], tuple[int, str]]

# Each wave of requests grows the total offset range covered by this factor.
_WAVE_GROWTH_FACTOR = 4

# A response plus the pagination state of its offset range and its search.
_FETCHED_SCHEMA = (
    f"{SCHEMAS['search_pages']}, query string, resume_at bigint, total bigint, error string,"
    " range_start bigint, next_offset bigint, is_sound boolean, ends_range boolean"
)
_SEARCH_COLUMNS = ("pull_id", "search_name", "query")
_RANGE_KEYS = ("pull_id", "range_start")


@dataclass
class HttpTransport:
    """Sends search requests to a tracker's search endpoint, over one connection per task.

    The credential is read on the executors from the configured environment variable, so it never
    appears in a query plan or log. Redirects are not followed, so it cannot leak to another host.
    """

    url: str
    credential_variable: str | None = None
    credential_header: str = "Authorization"
    timeout_seconds: float = 120
    _connection: http.client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )

    def __call__(self, parameters: Mapping[str, object]) -> tuple[int, str]:
        if self._connection is not None:
            try:
                return self._get(parameters)
            except ConnectionError:
                # The server may close an idle connection at any time, so reconnect and retry.
                self._connection.close()
        parsed_url = urllib.parse.urlsplit(self.url)
        is_http = parsed_url.scheme == "http"
        connection_cls = (
            http.client.HTTPConnection if is_http else http.client.HTTPSConnection
        )
        self._connection = connection_cls(
            parsed_url.netloc, timeout=self.timeout_seconds
        )
        return self._get(parameters)

    def _get(self, parameters: Mapping[str, object]) -> tuple[int, str]:
        headers = {"Accept": "application/json"}
        if self.credential_variable:
            headers[self.credential_header] = os.environ[self.credential_variable]
        path = urllib.parse.urlsplit(self.url).path
        self._connection.request(
            "GET", f"{path}?{urllib.parse.urlencode(parameters)}", None, headers
        )
        response = self._connection.getresponse()
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class DownloadCheckpoint:
    """Stores the valid responses of an unfinished download so that a rerun can skip them.

    The checkpoint is reused only for the same searches, fields and page size. Because the offsets
    of a live search drift over time, it expires once its oldest response reaches ``max_age``.
    """

    table: Table
    max_age: timedelta

    def resume(self, tag: str, empty_df: DataFrame) -> DataFrame:
        """Return the responses under ``tag``, or reset to ``empty_df`` if missing or expired."""
        if self.table.has(tag):
            committed = self.table.read()
            if committed.where(
                col("fetched_at") <= now() - lit(self.max_age)
            ).isEmpty():
                return committed
        return self.table.replace(empty_df, tag).frame

    def close(self) -> None:
        """Invalidate the checkpoint so that the next download of these searches starts over."""
        self.table.publish(lambda _: None, "closed")


def fetch_pages(
    searches: DataFrame,
    transport: Transport,
    field_ids: FieldIds = FieldIds(),
    page_size: int = PAGE_SIZE,
    max_connections: int = 8,
    first_page_id: int = 0,
    checkpoint: DownloadCheckpoint | None = None,
) -> DataFrame:
    """Download searches and return the materialized responses in the ``search_pages`` schema.

    Offsets are split into page-sized ranges that are fetched in parallel; if the server returns a
    short page, the rest of the range is requested. Ranges are fetched in growing waves until every
    search is exhausted, so a missing or incorrect total is tolerated.

    Args:
        searches: ``pull_id``, ``search_name`` and the ``query`` that is passed to the tracker.
        max_connections: Maximum number of concurrent requests.
        first_page_id: The first page ID to assign. IDs increase by pull and offset.
        checkpoint: Where each wave commits its valid responses, even if other requests failed.
            Each range then resumes from its last committed offset.

    Raises:
        DownloadFailed: On an HTTP error, a redirect, a timeout or a lost connection.
    """
    require_columns(searches, "the searches", "pull_id", "search_name", "query")
    schema = StructType.fromDDL(_FETCHED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    base_params = {"fieldsByKeys": "false", "fields": ",".join(astuple(field_ids))}

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset_range in (row for batch in batches for row in batch.to_pylist()):
            for page in _fetch_range_pages(
                offset_range, lambda params: transport(params | base_params), page_size
            ):
                yield pa.RecordBatch.from_pylist([page], arrow_schema)
                # Raising would trigger Spark task retries, each resending all the task's requests.
                if page["error"]:
                    return

    committed = searches.sparkSession.createDataFrame([], schema).limit(0)
    if checkpoint:
        digest = xxhash64(*_SEARCH_COLUMNS, lit(base_params["fields"]), lit(page_size))
        tag = str(searches.agg(F.hex(bit_xor(digest))).first()[0])
        committed = checkpoint.resume(tag, committed)

    error = expr(
        "min(error || format_string(' at offset %d of %s', start_at, search_name))"
    )
    ranges = searches.selectExpr(
        *_SEARCH_COLUMNS, "0L AS range_start", "true AS is_last"
    )
    waves = []
    while True:
        saved_pages = committed.join(ranges, list(_RANGE_KEYS), "left_semi")
        missing_ranges = _find_missing_ranges(ranges, saved_pages).repartition(
            max_connections
        )
        fetched = materialize(
            missing_ranges.mapInArrow(fetch_partition, schema), error=error
        )
        if checkpoint and fetched.rows:
            checkpoint.table.append(fetched.frame.where("is_sound"), tag)
        if fetched.metrics["error"]:
            raise DownloadFailed(fetched.metrics["error"])
        waves.append(fetched.frame.unionByName(saved_pages))
        unfinished = materialize(waves[-1].where("resume_at IS NOT NULL").drop("body"))
        if not unfinished.rows:
            columns = StructType.fromDDL(SCHEMAS["search_pages"]).names
            return _with_page_ids(
                reduce(DataFrame.union, waves).select(*columns), first_page_id
            )
        last_offset = least("total", _WAVE_GROWTH_FACTOR * col("resume_at")) - 1
        range_starts_sql = (
            f"explode(sequence(resume_at, last, {page_size})) AS range_start"
        )
        ranges = (
            unfinished.frame.withColumn("last", last_offset)
            .selectExpr(*_SEARCH_COLUMNS, "last", range_starts_sql)
            .selectExpr(
                *_SEARCH_COLUMNS,
                "range_start",
                f"range_start + {page_size} > last AS is_last",
            )
        )


def _find_missing_ranges(ranges: DataFrame, saved_pages: DataFrame) -> DataFrame:
    """Return the ranges not fully covered by ``saved_pages``, each with its ``start_at`` offset."""
    progress = saved_pages.groupBy(*_RANGE_KEYS).agg(
        F.max("next_offset"), bool_or("ends_range")
    )
    return (
        ranges.join(
            progress.toDF(*_RANGE_KEYS, "reached", "is_full"), list(_RANGE_KEYS), "left"
        )
        .where("is_full IS NOT TRUE")
        .select(*ranges.columns, coalesce("reached", "range_start").alias("start_at"))
    )


def _with_page_ids(pages: DataFrame, first_page_id: int) -> DataFrame:
    page_keys = ["pull_id", "start_at"]
    page_ids = lookup(
        number_rows(pages.select(*page_keys), page_keys, "page_id", first_page_id)
    )
    return pages.drop("page_id").join(page_ids, page_keys).select(*pages.columns)


def _fetch_range_pages(
    offset_range: dict, transport: Transport, page_size: int
) -> Iterator[dict]:
    """Yield the pages of one range. A wave's last page sets ``resume_at`` if the search continues."""
    offset = offset_range["start_at"]
    end_offset = offset_range["range_start"] + page_size
    finished = False
    while offset < end_offset and not finished:
        params = {
            "jql": offset_range["query"],
            "startAt": offset,
            "maxResults": end_offset - offset,
        }
        try:
            status, body = transport(params)
            error = f"HTTP {status}" if status >= 300 else None
        except (OSError, http.client.HTTPException) as exc:
            status, body, error = None, "", repr(exc)
        page = {"start_at": offset, "http_status": status, "body": body, "error": error}
        counts = None if error else _parse_issue_counts(body)
        issue_count, page["total"] = counts or (0, None)
        offset += issue_count
        finished = not issue_count or (
            page["total"] is not None and offset >= page["total"]
        )
        if offset_range["is_last"] and offset >= end_offset and not finished:
            page["resume_at"] = offset
        page |= {
            "is_sound": counts is not None,
            "ends_range": finished or offset >= end_offset,
        }
        yield offset_range | page | {
            "next_offset": offset,
            "fetched_at": datetime.now(timezone.utc),
        }


def _parse_issue_counts(body: str) -> tuple[int, int | None] | None:
    """Return the issue count and total (if an integer), or None if the body is not a JSON object."""
    try:
        page = json.loads(body)
    except ValueError:
        page = None
    if not isinstance(page, dict):
        return None
    issues = page.get("issues")
    total = page.get("total")
    return len(issues) if isinstance(issues, list) else 0, (
        total if type(total) is int else None
    )
