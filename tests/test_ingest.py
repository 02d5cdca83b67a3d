"""Test allowlists, the default and strict matching rules, and ingest jobs with explicit cases."""

import json
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    read_csv_output,
    read_part_files,
)
from ticketloom.errors import InvalidInput
from ticketloom.operators.allowlist import validate_files, load_allowlist
from ticketloom.plans import tickets
from ticketloom.plans.allowlists import draft_allowlist
from ticketloom.plans.download import run_download
from ticketloom.plans.ingest import run_ingest, run_strict_ingest
from ticketloom.schemas import SCHEMAS, FieldIds
from ticketloom.sinks.editions import Table, resolve_current_path
from ticketloom.sources.text_files import read_allowlist_files

# The vehicles, tickets and invalid files in this module are synthetic test data.
ALLOWLIST = """VIN: tst0001
1. FRS.01.02
2. frs 01. 03.
3. FRS.01.02

vin : TST0002
1. FRS.03.05.7
2. FRS.01.02

VIN:TST0001
9. FRS.01.02.4
"""


def linked(code):
    return {"fields": {"summary": code}}


# Each case holds the input VIN, FRS and TPV fields, then the expected (FRS, TPV, VIN) under the
# default matching rule, or None if the ticket is rejected.
CASES = {
    "T-1": (" tst0001 ", linked("FRS.01.02"), None, ("01.02", "", "TST0001")),
    "T-2": ("TST0002", linked("FRS.03.05"), "7", ("03.05.7", "7", "TST0002")),
    "T-3": ("TST0001", linked("FRS.01.02"), "4", ("01.02", "4", "TST0001")),
    "T-4": (
        ["TST0002", {"value": "tst0001"}],
        linked("FRS.01.02"),
        None,
        ("01.02", "", "TST0001"),
    ),
    "T-5": (
        ["TST0001", "TST0002"],
        linked("FRS.03.05"),
        7,
        ("03.05.7", "7", "TST0002"),
    ),
    "T-6": (None, linked("FRS.01.02"), None, None),
    "T-7": ("TST0001", "FRS.01.02", None, None),
    "T-8": ("TST0002", linked("FRS.01.03"), None, None),
    "T-9": ("TST0002", linked("FRS.03.05"), {"value": "7"}, None),
    "T-10": (
        {"value": None, "name": "TST0001"},
        linked("FRS 01.03"),
        0,
        ("01.03", "", "TST0001"),
    ),
}


def make_allowlist_files_df(spark, *texts):
    rows = [
        (file_id, "team", date(2026, 1, 1), text) for file_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMAS["allowlist_files"])


def make_search_pages_df(spark, issue_keys):
    """Build search pages for one successful pull and one failed pull of the given cases."""
    common_fields = {
        FieldIds.summary: "[A/C] Điều hòa không mát / Air conditioning is not cold",
        FieldIds.found_datetime: "2026-07-30T08:15:00.000+0700",
        FieldIds.severity: {"value": "High"},
        FieldIds.status: {"name": "Open"},
        FieldIds.program: {"value": "A"},
    }
    field_ids = (FieldIds.vin, FieldIds.frs, FieldIds.tpv)
    issues = [
        {"key": key, "fields": common_fields | dict(zip(field_ids, CASES[key]))}
        for key in issue_keys
    ]
    body = json.dumps({"total": len(issues), "issues": issues})
    rows = [(1, 1, "s", 0, None, 200, body), (2, 2, "s", 0, None, 500, body)]
    return spark.createDataFrame(rows, SCHEMAS["search_pages"])


def test_allowlist_handles_bom_line_endings_and_duplicates(spark):
    bom_crlf_text = "\N{BYTE ORDER MARK}" + ALLOWLIST.replace("\n", "\r\n")
    allowlist = load_allowlist(
        make_allowlist_files_df(
            spark, ALLOWLIST, bom_crlf_text, ALLOWLIST.replace("\n", "\r")
        )
    )
    assert sorted(row[:3] for row in collect_rows(allowlist.pairs)) == [
        ("TST0001", "01.02", 3),
        ("TST0001", "01.02.4", 3),
        ("TST0001", "01.03", 3),
        ("TST0002", "01.02", 3),
        ("TST0002", "03.05.7", 3),
    ]
    assert (allowlist.counts["allowed_pairs"], allowlist.counts["allowed_vins"]) == (
        5,
        2,
    )


def test_validation_reports_all_errors_and_rejects_invalid_files(spark):
    errors_by_text = {
        "1. FRS.01": [(0, "no_vin", None), (1, "entry_before_vin", None)],
        "VIN: A\n\n1. FRS.": [(1, "vin_without_entry", "A"), (3, "empty_frs", "A")],
        "VIN: A\n1. 7\nFRS.01\n1.": [
            (3, "unrecognised_line", "A"),
            (4, "unrecognised_line", "A"),
        ],
        "VIN:  ": [(0, "no_vin", None), (1, "unrecognised_line", None)],
        "": [(0, "no_vin", None)],
        "VIN: B\nVIN: C\n1. 7\nVIN: B": [(1, "vin_without_entry", "B")],
        "VIN: A\nVIN: a\n1. 7": [],
        "VIN: A\n01.02": [],
    }
    result = validate_files(make_allowlist_files_df(spark, *errors_by_text))
    expected = [
        (file_id, *error)
        for file_id, errors in enumerate(errors_by_text.values())
        for error in errors
    ]
    assert_same_rows(collect_rows(result.errors), expected)
    assert_same_rows(
        collect_rows(result.entries.select("vin", "frs")), [("A", "7"), ("A", "02")]
    )


@pytest.mark.parametrize("texts", [[], ["a note"]])
def test_ingest_requires_valid_allowlist(spark, tmp_path, texts):
    with pytest.raises(InvalidInput, match="is accepted"):
        run_ingest(
            make_search_pages_df(spark, CASES),
            make_allowlist_files_df(spark, *texts),
            tmp_path,
        )


def test_default_ingest_writes_matches_and_rerun_overwrites_output(spark, tmp_path):
    files_df = make_allowlist_files_df(spark, ALLOWLIST, "a note")
    result = run_ingest(
        make_search_pages_df(spark, [*CASES, "T-1"]), files_df, tmp_path
    )
    header, records = read_csv_output(spark, tmp_path / "issues_csv")
    assert header == "Key,Summary,Found datetime,FRS,TPV,Severity,VIN,Status,Program"
    assert ",".join(records[0]) == (
        "T-1,[A/C] Điều hòa không mát,2026-07-30 08:15:00GMT+7,01.02,,High,TST0001,Open,A"
    )
    expected = [(key, *CASES[key][3]) for key in [*CASES, "T-1"] if CASES[key][3]]
    assert [(r[0], r[3], r[4], r[6]) for r in records] == expected
    assert [row[3:] for row in sorted(collect_rows(result.rows))] == records
    expected_counts = {
        "downloaded": 11,
        "kept": 7,
        "failed_pulls": 1,
        "refused_files": 1,
    }
    assert expected_counts.items() <= result.counts.items()
    assert {
        row[0]
        for row in collect_rows(Table(spark, tmp_path / "refused_allowlists").read())
    } == {1}

    run_ingest(make_search_pages_df(spark, []), files_df, tmp_path)
    assert read_part_files(spark, tmp_path / "issues_csv") == [
        f"\N{BYTE ORDER MARK}{header}\n"
    ]


def test_strict_ingest_splits_issues_into_kept_and_rejected_csvs(spark, tmp_path):
    result = run_strict_ingest(
        make_search_pages_df(spark, CASES),
        make_allowlist_files_df(spark, ALLOWLIST),
        tmp_path,
    )
    kept_header, kept_records = read_csv_output(spark, tmp_path / "kept_csv")
    rejected_header, rejected_records = read_csv_output(
        spark, tmp_path / "rejected_csv"
    )
    assert (
        kept_header
        == rejected_header
        == "Key,Summary,Found datetime,FRS,Severity,VIN,Status,Program"
    )
    assert [record[0] for record in kept_records] == ["T-1", "T-3"]
    assert [record[0] for record in rejected_records] == [
        k for k in CASES if k not in ("T-1", "T-3")
    ]
    assert {"downloaded": 10, "kept": 2, "rejected": 8}.items() <= result.counts.items()


def test_failed_pull_is_reported_and_writes_no_issues(spark, tmp_path):
    run_download(make_search_pages_df(spark, ["T-1"]), tmp_path)
    landed_rows = collect_rows(Table(spark, tmp_path / "landed_issues").read())
    assert [row[:4] for row in landed_rows] == [(1, 0, 1, "T-1")]
    assert collect_rows(Table(spark, tmp_path / "failed_pulls").read()) == [
        (2, "http_error", 0, 0, 1)
    ]


def test_quarantine_preserves_raw_json(spark, awkward, tmp_path):
    tickets.reject_reasons(spark, awkward.folder, tmp_path)
    raw_json_by_id = {
        ticket.record_id: ticket.fields_json for ticket in awkward.fetched
    }
    expected = [(*row, raw_json_by_id[row[0]]) for row in awkward.reject_reasons()]
    assert_same_rows(
        collect_rows(Table(spark, tmp_path / "quarantine").read()), expected
    )


def test_upsert_issues_is_idempotent(spark, awkward, tmp_path):
    tickets.upsert_issues(spark, awkward.folder, tmp_path)
    table = Table(spark, tmp_path / "keyed_issues", ["issue_key"])
    expected = [row[:-1] for row in awkward.upsert_issues() if row[-1] != "deleted"]
    assert_same_rows(collect_rows(table.read()), expected)

    version = table.current()
    rerun_rows = collect_rows(tickets.upsert_issues(spark, awkward.folder, tmp_path))
    assert_same_rows(rerun_rows, [(*row, "unchanged") for row in expected])
    assert table.current() == version


def test_draft_allowlist_round_trips_through_multiple_part_files(
    spark, sample, limits, tmp_path
):
    with limits(window_rows=1):
        draft_pairs = collect_rows(
            draft_allowlist(spark, sample.folder, tmp_path).select("vin", "frs")
        )
    draft_path = resolve_current_path(spark, tmp_path / "allowlist_draft")
    allowlist = load_allowlist(read_allowlist_files(spark, draft_path))
    assert (
        allowlist.counts["allowlist_files"] > 1
        and not allowlist.counts["refused_files"]
    )
    assert_same_rows(collect_rows(allowlist.pairs.select("vin", "frs")), draft_pairs)
