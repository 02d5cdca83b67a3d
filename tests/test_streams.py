"""Streaming jobs produce correct output between batches and after replaying an uncommitted one."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.brute_force.expected import ExpectedResults
from tests.support import assert_same_rows, collect_rows
from ticketloom.plans import streams
from ticketloom.sinks.editions import Table
from ticketloom.streaming.batches import backfill, start_foreach_batch

SOURCES = {
    "stream_ingest": "raw_issues",
    "stream_daily_counts": "raw_issues",
    "stream_latest_issues": "raw_issues",
    "stream_pull_status": "search_pages",
    "stream_embed": "issue_csv_files",
    "stream_duplicate_alerts": "complaints",
    "stream_clusters": "complaints",
    "stream_complaint_episodes": "complaints",
}


def delete_last_commit(output_dir):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits = sorted(output_dir.glob("*/_stream/commits/[0-9]*"))
    assert len(commits) > 1
    for entry in commits[-1].parent.glob(f"*{commits[-1].name}*"):
        entry.unlink()


@pytest.mark.parametrize("name", SOURCES)
def test_restart_does_not_lose_or_duplicate_rows(spark, awkward, tmp_path, name):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    source = f"{SOURCES[name]}.parquet"
    shutil.copytree(awkward.folder, data_dir, ignore=shutil.ignore_patterns(source))
    (data_dir / source).mkdir()
    rows = pq.read_table(Path(awkward.folder, source))

    def ingest_and_verify(*parts):
        for part in parts:
            file = data_dir / source / f"part-{part}.parquet"
            pq.write_table(rows[part::3], file)
            # Simulate late arrival: each file's mtime is months older than the previous file's.
            os.utime(file, (0, file.stat().st_mtime - part * 10**7))
        actual = collect_rows(getattr(streams, name)(spark, data_dir, output_dir))
        if name == "stream_embed":
            assert_same_rows(
                [row[:4] for row in actual], ExpectedResults(data_dir).sheet_summaries()
            )
        else:
            assert_same_rows(actual, getattr(ExpectedResults(data_dir), name)())

    ingest_and_verify(0, 1)
    delete_last_commit(output_dir)
    ingest_and_verify(2)


def test_backfill_splits_single_file_into_batches_in_caller_session(
    spark, awkward, tmp_path
):
    batches = []
    stream = backfill(spark, awkward.folder, "complaints", tmp_path)
    stream = stream.dropDuplicates(["complaint_id"])
    table = Table(spark, tmp_path / "table")
    start_foreach_batch(
        table, stream, lambda batch, _: batches.append(batch)
    ).awaitTermination()
    assert len(batches) == 3 and all(
        batch.frame.sparkSession is spark for batch in batches
    )
    assert sum(batch.frame.count() for batch in batches) == len(awkward.complaints)
