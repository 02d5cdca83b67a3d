"""Tests for the live download against a fake tracker. No network requests are made."""

import http.client
import json
from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path
from tempfile import mkdtemp
from types import SimpleNamespace

import pytest

from tests.support import collect_rows
from ticketloom.errors import DownloadFailed
from ticketloom.plans.download import get_latest_pulls, pull_changes, run_live_download
from ticketloom.sinks.editions import Table
from ticketloom.sources.tracker import HttpTransport

# Request offsets for 23 issues, fetched in ranges of five with a server page limit of three.
OFFSETS = [0, 3, 5, 8, 10, 13, 15, 18, 20]


def tracker(request):
    """Simulate a tracker whose issue count, page limit and reported total come from the query."""
    search = json.loads(request["jql"])
    start = request["startAt"]
    assert "customfield_11731" in request["fields"].split(",")
    if start == search.get("fails_at"):
        if search["status"] is None:
            raise TimeoutError("timed out")
        return search["status"], "<html>"
    stop = min(start + min(search["cap"], request["maxResults"]), search["held"])
    issues = [{"key": f"T-{number}"} for number in range(start, stop)]
    return 200, json.dumps(
        {"total": search["total"]} | ({"issues": issues} if issues else {})
    )


def download(spark, output_dir, *searches, transport=tracker, **options):
    rows = [
        (pull_id, "search", json.dumps(search))
        for pull_id, search in enumerate(searches)
    ]
    searches_df = spark.createDataFrame(
        rows, "pull_id bigint, search_name string, query string"
    )
    return run_live_download(
        searches_df, transport, output_dir, page_size=5, connections=3, **options
    )


def test_downloads_each_issue_once_regardless_of_pagination(spark, tmp_path):
    searches = [
        {"held": 23, "cap": 5, "total": 23},
        {"held": 23, "cap": 3, "total": 23},
        {"held": 10, "cap": 4, "total": None},
        {"held": 10, "cap": 4, "total": "10"},
        {"held": 4, "cap": 4, "total": 30},
        {"held": 12, "cap": 5, "total": 10**15},
        {"held": 5, "cap": 5, "total": 5},
        {"held": 0, "cap": 5, "total": 0},
    ]
    actual = sorted(collect_rows(download(spark, tmp_path, *searches).rows))
    expected = [
        (p, n, f"T-{n}") for p, s in enumerate(searches) for n in range(s["held"])
    ]
    assert [(pull_id, offset, key) for pull_id, offset, _, key, _ in actual] == expected

    pages_df = (
        Table(spark, tmp_path / "search_pages").read().select("pull_id", "start_at")
    )
    requested = sorted(collect_rows(pages_df))
    assert [offset for pull_id, offset in requested if pull_id == 0] == [
        0,
        5,
        10,
        15,
        20,
    ]
    assert [offset for pull_id, offset in requested if pull_id == 2] == [
        0,
        4,
        5,
        9,
        10,
        15,
    ]


def test_second_download_appends_a_new_pull(spark, tmp_path):
    for issue_count in (7, 8):
        download(spark, tmp_path, {"held": issue_count, "cap": 5, "total": issue_count})
    pages_df = Table(spark, tmp_path / "search_pages").read()
    assert sorted(collect_rows(pages_df.select("pull_id", "page_id"))) == [
        (0, 0),
        (0, 1),
        (1, 2),
        (1, 3),
    ]
    assert {row.pull_id for row in get_latest_pulls(pages_df).collect()} == {1}
    assert [row[:4] for row in collect_rows(pull_changes(spark, tmp_path))] == [
        (1, "T-7", 0, "added")
    ]


@pytest.mark.parametrize(
    "status, message",
    [
        (503, "HTTP 503 at offset 10"),
        (200, "bad_body"),
        (None, "timed out.* at offset 10"),
    ],
)
def test_bad_response_raises_and_writes_no_output(spark, tmp_path, status, message):
    with pytest.raises(DownloadFailed, match=message):
        download(
            spark, tmp_path, dict(held=23, cap=5, total=23, fails_at=10, status=status)
        )
    assert not list(tmp_path.iterdir())


@pytest.fixture
def attempt(spark, tmp_path):
    """Provide a resumable download with short pages that returns successfully fetched offsets."""

    def run(fault_status=None, issue_count=23, resume_within=timedelta(hours=1)):
        marker_dir = Path(mkdtemp(dir=tmp_path))
        handler = tracker

        def transport(request):
            if fault_status and request["startAt"] == 13:
                return fault_status, "<html>"
            (marker_dir / str(request["startAt"])).touch(exist_ok=False)
            return handler(request)

        search = dict(held=issue_count, cap=3, total=issue_count)
        options = dict(resume_within=resume_within)
        with pytest.raises(DownloadFailed) if fault_status else nullcontext():
            issues_df = download(
                spark, tmp_path / "out", search, transport=transport, **options
            ).rows
            actual = sorted(collect_rows(issues_df.select("issue_offset", "issue_key")))
            assert actual == [(number, f"T-{number}") for number in range(issue_count)]
        return sorted(int(marker.name) for marker in marker_dir.iterdir())

    return run


@pytest.mark.parametrize("fault", [503, 200])
def test_rerun_requests_only_missing_offsets(attempt, fault):
    first, second = attempt(fault), attempt()
    assert {0, 3, 10} <= set(first) and 13 in second
    assert sorted(first + second) == OFFSETS


def test_does_not_resume_expired_unrelated_or_completed_downloads(attempt):
    attempt(503)
    assert attempt(503, resume_within=timedelta(microseconds=1))[0] == 0
    assert attempt(issue_count=22) == attempt(issue_count=22) == OFFSETS


def test_http_transport_reuses_connection_and_reads_credential_lazily(monkeypatch):
    requests_by_connection = []
    responses = iter([200, 401, ConnectionResetError(), 200])

    def connect(host, timeout):
        requests = []
        requests_by_connection.append(requests)

        def get_response():
            if isinstance(status := next(responses), Exception):
                raise status
            return SimpleNamespace(status=status, read=lambda: b"{}")

        return SimpleNamespace(
            request=lambda *args: requests.append((host, *args)),
            getresponse=get_response,
            close=list,
        )

    monkeypatch.setattr(http.client, "HTTPSConnection", connect)
    # The URL and credential are dummy values.
    transport = HttpTransport("https://tracker.invalid/search", "TRACKER_CREDENTIAL")
    monkeypatch.setenv("TRACKER_CREDENTIAL", "made-up")
    assert transport({"jql": "filter = 1", "startAt": 0}) == (200, "{}")
    assert [transport({})[0] for _ in range(2)] == [401, 200]
    assert list(map(len, requests_by_connection)) == [3, 1]
    host, _, path, _, headers = requests_by_connection[0][0]
    assert (host, path) == ("tracker.invalid", "/search?jql=filter+%3D+1&startAt=0")
    assert headers["Authorization"] == "made-up" and "made-up" not in repr(transport)
