"""Compare each exact query with its brute-force reference and its SQL version, if any."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests.brute_force.expected import ExpectedResults
from tests.support import assert_same_rows, limit_settings, query_rows, run_duckdb_query
from ticketloom.plans import sql
from ticketloom.plans.catalog import all_queries

EXACT_QUERIES = sorted(name for name in all_queries() if hasattr(ExpectedResults, name))

# Lower limits let small datasets exercise the code paths used for very large inputs.
LIMITS = {
    "usual": {},
    "low": {"task_rows": 60, "task_links": 50, "window_rows": 6, "broadcast_bytes": 0},
    "lowest": {"task_rows": 14},
    "screened": {"task_values": 64 * 12},
}

# Together, these queries cover every branch that depends on group or lookup table size.
SIZE_AWARE_QUERIES = """
    allowlist_changes allowlist_errors allowlist_lines assign_complaints cluster_by_wording
    cluster_embeddings cluster_frs_lift cluster_report complaint_search defect_cooccurrence
    download_issues ingest_multi merge_tree nearest_issues pull_changes pull_status reject_reasons
    related_groups similar_pairs status_history stream_duplicate_alerts triage_queue
    update_clusters write_issue_csv apply_reviews escaped_defects resolution_times
""".split()
SMALL_GROUP_SIZE_AWARE_QUERIES = """
    cluster_audit confirmed_groups cross_program_matches stream_clusters vehicle_repeats
""".split()
SCREENED_QUERIES = "cluster_issues misfiled_issues related_groups similar_pairs".split()


class QueryCase(NamedTuple):
    query: str
    tables: str
    limits: str = "usual"


CASES = [
    *(QueryCase(name, "awkward", "screened") for name in SCREENED_QUERIES),
    *(QueryCase(name, "awkward", "lowest") for name in SMALL_GROUP_SIZE_AWARE_QUERIES),
    *(QueryCase(name, "awkward", "low") for name in SIZE_AWARE_QUERIES),
    *(
        QueryCase(name, tables)
        for name in EXACT_QUERIES
        for tables in ("awkward", "sample", "empty")
    ),
]


@pytest.fixture(scope="module")
def running(request, spark):
    """Run the selected cases concurrently, since a single query leaves most cores idle."""
    sessions = {name: spark.newSession() for name in LIMITS}
    for name, limits in LIMITS.items():
        for setting in limit_settings(limits).items():
            sessions[name].conf.set(*setting)
    items = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for case in (item.callspec.params["case"] for item in items):
            data_dir = request.getfixturevalue(case.tables).folder
            futures[case] = pool.submit(
                query_rows, sessions[case.limits], case.query, data_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query(request, running, case):
    tables = request.getfixturevalue(case.tables)
    actual = running[case].result()
    assert_same_rows(actual, getattr(tables, case.query)())
    assert actual or case.tables == "empty", "these tables do not exercise the query"
    if case.tables == "sample" and case.query in sql.names():
        assert_same_rows(
            actual, run_duckdb_query(sql.load_statement(case.query), tables.folder)
        )
