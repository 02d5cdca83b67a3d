"""Versioned outputs with atomic commits.

An output is a directory of numbered versions (``edition-NNNNNN``). Each write creates a new version
and then adds a commit marker. Readers see only committed versions, so a rerun replaces the previous
result and an interrupted run leaves it intact. Nothing is deleted. An output supports only one
writer at a time.

For external tools, the ``_CURRENT`` file lists the active versions and their kinds, newest first.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank, regexp_extract
from pyspark.sql.types import BooleanType, StructField, StructType

from ticketloom.errors import InvalidInput
from ticketloom.runtime import MaterializedFrame, repartition_and_sort, observe_metrics
from ticketloom.sinks.buckets import BucketLayout

FULL = "full"
APPENDED = "appended"
CHANGED = "changed"
DELETED_COLUMN = "is_deleted"

# Compact a table's newest versions once it has this many active append or upsert versions.
MAX_CHANGED_EDITIONS = 16

_VERSION_DIR_PATTERN = re.compile(r"edition-(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"_FINISHED-([a-z]+)(\d*)-(.*)")


@dataclass(frozen=True)
class OutputVersion:
    """A committed write. Its tag lets a restarted job detect work that is already done.

    It covers all versions from number ``since`` up to its own.
    """

    path: str
    kind: str
    tag: str
    since: int


class Output:
    """A directory of output versions on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.folder).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._known: list[int] | None = None

    def editions(self) -> Iterator[OutputVersion]:
        """Yield the committed versions that have not been superseded, newest first."""
        covered_from = inf
        for number in (
            number for number in reversed(self._numbers()) if number < covered_from
        ):
            path = self._edition_path(number)
            for marker in self._files.globStatus(self._path(f"{path}/_FINISHED-*")):
                kind, since, tag = _COMMIT_MARKER_PATTERN.fullmatch(
                    marker.getPath().getName()
                ).groups()
                covered_from = 0 if kind == FULL else int(since or number)
                yield OutputVersion(path, kind, tag, covered_from)

    def current(self) -> OutputVersion | None:
        """Return the latest committed version, if any."""
        return next(self.editions(), None)

    def has(self, tag: str) -> bool:
        """Return whether the latest committed version has this tag."""
        current = self.current()
        return current is not None and current.tag == tag

    def publish(
        self,
        write_fn: Callable[[str], None],
        tag: str = "",
        kind: str = FULL,
        since: int | None = None,
    ) -> str:
        """Call ``write_fn`` with a new version path, commit that version, and return the path."""
        path = self._edition_path(max(self._numbers(), default=0) + 1)
        write_fn(path)
        self._files.create(
            self._path(f"{path}/_FINISHED-{kind}{since or ''}-{tag}"), False
        ).close()
        lines = (
            f"{version.path.rpartition('/')[2]} {version.kind}\n"
            for version in self.editions()
        )
        self._write_text(f"{self.folder}/_CURRENT", "".join(lines))
        return path

    def _write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def _edition_path(self, number: int) -> str:
        return f"{self.folder}/edition-{number:06d}"

    def _numbers(self) -> list[int]:
        """Return sorted version numbers. The directory can be large, so it is listed only once."""
        if self._known is None:
            statuses = self._files.globStatus(self._path(f"{self.folder}/edition-*"))
            matches = (
                _VERSION_DIR_PATTERN.fullmatch(status.getPath().getName())
                for status in statuses
            )
            self._known = sorted(int(match[1]) for match in matches if match)
        next_number = max(self._known, default=0) + 1
        while self._files.exists(self._path(self._edition_path(next_number))):
            self._known.append(next_number)
            next_number += 1
        return self._known


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of the current full snapshot, or ``path`` if it has no committed version."""
    version = Output(spark, path).current()
    if version and version.kind != FULL:
        raise InvalidInput(
            f"{path} is spread over several editions; read it with Table"
        )
    return version.path if version else str(path)


class Table(Output):
    """A Parquet table that supports overwrite, plus upsert if it has a key or append if not.

    With a ``layout`` column, rows are clustered by that column so that filters on it can skip data.
    A table overwritten with a ``BucketLayout`` keeps it for all later appends and upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str] = (),
        layout: str | None = None,
    ):
        super().__init__(spark, folder)
        self.key, self.layout = list(key), layout
        self._schema: StructType | None = None

    def replace(
        self,
        rows: DataFrame,
        tag: str = "",
        check: Callable[[dict], None] | None = None,
        buckets: BucketLayout | None = None,
        **metrics: Column,
    ) -> MaterializedFrame:
        """Overwrite the table with ``rows``, and return them as read back from storage.

        ``check`` receives the write metrics before the commit. If it raises, the table is unchanged.
        """
        return self._write(rows, tag, FULL, metrics, buckets, check=check)

    def append(
        self, rows: DataFrame, tag: str = "", **metrics: Column
    ) -> MaterializedFrame:
        """Append ``rows`` to a table without a key, and return them as read back from storage."""
        if self.key:
            raise InvalidInput(f"{self.folder} has a key; use upsert")
        appended = self._write(rows, tag, APPENDED, metrics, self.buckets())
        self._compact(tag)
        return appended

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Replace the stored rows of every key that occurs in ``rows``, writing only the changes.

        A row whose optional ``DELETED_COLUMN`` is true is a tombstone that deletes its key.
        """
        if not self.key:
            raise InvalidInput(f"{self.folder} has no key; use append")
        self._write(rows, tag, CHANGED, {}, self.buckets())
        self._compact(tag)

    def buckets(self) -> BucketLayout | None:
        """Return the table's bucket layout, or None if it is not bucketed."""
        metadata = self._bucket_note()
        return BucketLayout(metadata["column"], metadata["count"]) if metadata else None

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot of the table. Later writes do not affect the result.

        Args:
            predicate: A filter pushed down to the scan of every version. For a keyed table, it may
                reference only columns whose values are the same in all versions of a row.
        """
        versions = list(self.editions())
        if not versions:
            raise InvalidInput(f"no finished table in {self.folder}")
        return (
            self._merged(versions, predicate)
            .where(f"{DELETED_COLUMN} IS NOT TRUE")
            .drop(DELETED_COLUMN)
        )

    def _merged(
        self, versions: list[OutputVersion], predicate: Column | None = None
    ) -> DataFrame:
        """Merge the given versions, keeping the latest rows for each key, including tombstones."""
        if self._schema is None and (metadata := self._bucket_note()):
            self._schema = StructType.fromJson(metadata["schema"])
        elif self._schema is None:
            self._schema = (
                self.spark.read.parquet(versions[0].path).drop(DELETED_COLUMN).schema
            )
        schema = StructType([*self._schema, StructField(DELETED_COLUMN, BooleanType())])
        buckets = self.buckets()

        def scan(*paths: str) -> DataFrame:
            df = self._scan(schema, paths, buckets)
            return df if predicate is None else df.where(predicate)

        base_paths = [version.path for version in versions if version.kind != CHANGED]
        delta_paths = [version.path for version in versions if version.kind == CHANGED]
        if not delta_paths:
            return scan(*base_paths)
        if not self.key:
            raise InvalidInput(
                f"{self.folder} is changed by key; open it with that key"
            )
        if buckets:
            # A union would lose the bucketing, so read all versions in a single scan.
            version_number = regexp_extract(
                "_metadata.file_path", r"(\d+)/[^/]+$", 1
            ).cast("long")
            recency_rank = rank().over(
                Window.partitionBy(*self.key).orderBy(desc("_age"))
            )
            df = scan(*delta_paths, *base_paths).withColumn("_age", version_number)
            return df.withColumn("_age", recency_rank).where("_age = 1").drop("_age")

        delta_dfs = (
            scan(path).withColumn("_age", lit(age))
            for age, path in enumerate(delta_paths, 1)
        )
        changes_df = reduce(DataFrame.union, delta_dfs)
        recency_rank = rank().over(Window.partitionBy(*self.key).orderBy("_age"))
        ranked_df = (
            changes_df
            if len(delta_paths) == 1
            else changes_df.withColumn("_age", recency_rank)
        )
        df = ranked_df.where("_age = 1").drop("_age")
        if not base_paths:
            return df
        return df.unionByName(scan(*base_paths).join(changes_df, self.key, "left_anti"))

    def _scan(
        self, schema: StructType, paths: Sequence[str], buckets: BucketLayout | None
    ) -> DataFrame:
        if buckets is None:
            return self.spark.read.schema(schema).parquet(*paths)
        dir_names = ",".join(path.rpartition("/")[2] for path in paths)
        return buckets.read(
            self.spark, schema, f"{self._qualified(self.folder)}/{{{dir_names}}}"
        )

    def _bucket_note(self) -> dict | None:
        """Read the current bucket metadata. It holds the schema, as empty buckets have no files."""
        current = self.current()
        if not current or not self._files.exists(
            path := self._path(f"{current.path}/_BUCKETS")
        ):
            return None
        with closing(self._files.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def _qualified(self, path: str) -> str:
        """Fully qualify a path, as the catalog resolves relative paths against the warehouse."""
        return self._files.makeQualified(self._path(path)).toString()

    def _compact(self, tag: str) -> None:
        """Compact the newest versions into one, adding older ones only if they are not much larger.

        This limits write amplification: a row is rewritten only a few times, rather than after
        every few small changes.
        """
        versions = list(self.editions())
        if sum(version.kind != FULL for version in versions) < MAX_CHANGED_EDITIONS:
            return
        sizes = [
            self._files.getContentSummary(self._path(v.path)).getLength()
            for v in versions
        ]
        merge_count = max(2, len(versions) // 2)
        while merge_count < len(versions) and sizes[merge_count] <= 2 * sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        if merge_count >= len(versions):
            self.replace(self.read(), tag, buckets=self.buckets())
        else:
            kind = versions[0].kind
            since = versions[merge_count - 1].since
            self._write(
                self._merged(versions[:merge_count]),
                tag,
                kind,
                {},
                self.buckets(),
                since,
            )

    def _write(
        self,
        rows: DataFrame,
        tag: str,
        kind: str,
        metrics: dict[str, Column],
        buckets: BucketLayout | None,
        since: int | None = None,
        check: Callable[[dict], None] | None = None,
    ) -> MaterializedFrame:
        if buckets:
            rows = buckets.arrange(rows)
        elif self.layout:
            rows = repartition_and_sort(rows, self.layout)
        observed_df, observation = observe_metrics(rows, **metrics)
        schema = rows.drop(DELETED_COLUMN).schema

        def write_version(path: str) -> None:
            if buckets:
                buckets.write(observed_df, self._qualified(path))
                metadata = asdict(buckets) | {"schema": schema.jsonValue()}
                self._write_text(f"{path}/_BUCKETS", json.dumps(metadata))
            else:
                observed_df.write.parquet(path)
            if check:
                check(observation.get)

        path = self.publish(write_version, tag, kind, since)
        self._schema = schema
        return MaterializedFrame(self._scan(schema, [path], buckets), observation.get)
