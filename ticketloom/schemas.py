"""Input table schemas, issue sheet headers and tracker field ids."""

import re
from dataclasses import astuple, dataclass

from ticketloom.errors import InvalidInput

# Input table schemas. See the README for a description of each table.
SCHEMAS = {
    "search_pages": (
        "page_id bigint, pull_id bigint, search_name string, start_at bigint,"
        " fetched_at timestamp, http_status int, body string"
    ),
    "raw_issues": (
        "record_id bigint, search_name string, fetched_at timestamp, issue_key string,"
        " fields_json string"
    ),
    "allowlist_files": "file_id bigint, team string, listed_on date, file_text string",
    "issue_csv_files": "file_id bigint, file_name string, file_text string",
    "issue_rows": (
        "source_row bigint, issue_key string, summary string, found_datetime string, frs string,"
        " tpv string, severity string, vin string, status string, program string"
    ),
    "issue_vectors": (
        "vector_row bigint, source_row bigint, issue_key string, summary string,"
        " embedding array<float>"
    ),
    "complaints": (
        "complaint_id bigint, reported_at timestamp, program string, vin string, summary string,"
        " embedding array<float>"
    ),
    "duplicate_reviews": (
        "review_id bigint, key_a string, key_b string, is_duplicate boolean, reviewed_at timestamp"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Maps each issue sheet column to its header, in output order.
ISSUE_HEADERS = {
    "issue_key": "Key",
    "summary": "Summary",
    "found_datetime": "Found datetime",
    "frs": "FRS",
    "tpv": "TPV",
    "severity": "Severity",
    "vin": "VIN",
    "status": "Status",
    "program": "Program",
}


@dataclass(frozen=True)
class FieldIds:
    """Ids of the tracker fields to read. Custom field ids differ between installations."""

    summary: str = "summary"
    found_datetime: str = "customfield_17433"
    frs: str = "customfield_17403"
    tpv: str = "customfield_13600"
    severity: str = "customfield_10226"
    vin: str = "customfield_11731"
    status: str = "status"
    program: str = "customfield_10800"

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"[\w .-]+", field_id) for field_id in astuple(self)):
            raise InvalidInput(
                f"a field id is empty or holds a special character: {self}"
            )
