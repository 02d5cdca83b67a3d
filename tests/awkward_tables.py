"""Generate small input tables that are far dirtier and more skewed than real data.

All data is synthetic, including the deliberately corrupted text. To simulate skew, one program,
one vehicle, one ticket key and one vector each account for about a third of their table's rows.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tests.brute_force.tickets import HEADERS
from ticketloom.schemas import SCHEMAS

MARK = "\N{BYTE ORDER MARK}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
ODD_BREAK = "\N{LINE SEPARATOR}"
START = datetime(2026, 1, 30, 23, tzinfo=timezone.utc)
VIN_SAMPLES = ["RIG1"] * 3 + ["CAR1", "CAR2", "CAR22", "ẞTRASSE", "CAR 3", "12345"]
VIN_TYPOS = ["RIG", "RIG11", "RGI1", "CAR3", "xcar1", "CAR😀", "0", " ", "R" * 300]
FRS_CODES = [
    "FRS.01.02",
    "frs 01. 03.",
    "FRS.01.02.4",
    "FRSFRS1",
    "1.2",
    "FRS-7",
    "01.03.2.0",
]
SUFFIXES = [None, None, "4", 2, 2.0, ".2", 0, "0", {"b": 1, "a": "é"}]
PROGRAMS = ["A"] * 4 + [
    "B",
    "B",
    " B\x1f",
    "b",
    "Đ, c",
    "two\nlines",
    "😀",
    "\xa0",
    "",
    None,
]
STATUSES = [
    "Open",
    "Open",
    "Closed",
    "Resolved",
    "Rejected",
    "closed",
    " Open",
    "",
    None,
]
SEVERITIES = ["Low", "Medium", "High", "Critical", "high", " Low", "", None]
SUMMARIES = [
    "[A/C] Điều hòa không mát / not cold",
    "[a[b/c]/d] door rattles when it is closed e/f",
    "Door  RATTLES when it is closed",
    "door rattles when it is closed, again",
    " door rattles when it is closed ",
    "a] [b/c] d/e",
    "[open a/b 😀 [x/y] ",
    'said "no", then\r\nleft C:\\log\\',
    "#1 lone\rreturn",
    f"{WIDE}ΟΔΟΣ İx{ODD_BREAK}ba\N{COMBINING GRAVE ACCENT}n\x85",
    "NA",
    "/x",
    "?!",
    "\t",
    "",
    None,
]


def write_table(output_dir, name, rows):
    """Write tuples to Parquet using the schema of table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{output_dir}/{name}.parquet")


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick, self.chance = self.random.choice, lambda p: self.random.random() < p
        self.defects = [[self.random.gauss(0, 1) for _ in range(64)] for _ in range(7)]
        self.issues = self._issues()

    def write(self, output_dir):
        for name in SCHEMAS:
            rows = list(getattr(self, name)())
            self.random.shuffle(rows)
            write_table(output_dir, name, rows)

    def key(self):
        if self.chance(0.25):
            return self.pick(["K-1", "K-1", "K-1", " K-1\xa0", "k-1", "", " ", None])
        return f"K-{self.random.randrange(2, 150)}"

    def time(self, days=60):
        return START + timedelta(hours=12 * self.random.randrange(2 * days))

    def vector(self):
        if self.chance(0.08):
            valid_vector = self.defects[0]
            invalid_vectors = [
                [value, *valid_vector[1:]]
                for value in (None, float("nan"), float("-inf"))
            ]
            return self.pick(
                [
                    None,
                    [],
                    [0.0] * 64,
                    [0.0, None],
                    [0.0],
                    valid_vector[:63],
                    *invalid_vectors,
                ]
            )
        if self.chance(1 / 3):
            scale = self.pick([1, 1, 1, 1, 3.7, 1e-30, 1e30])
            return [x * scale for x in self.defects[0]]
        noise = self.pick([0, 0.25, 0.4, 0.45, 0.6])
        return [x + self.random.gauss(0, noise) for x in self.pick(self.defects)]

    def vin_field(self, depth=0):
        if self.chance(0.6) or depth > 3:
            edge_cases = [f"{WIDE}car1 ", 12345, 0, 1.5, True, False, None]
            return self.pick([*VIN_SAMPLES, *VIN_SAMPLES, *VIN_TYPOS, *edge_cases])
        inner = self.vin_field(depth + 1)
        nested = inner
        for _ in range(12):
            nested = [{"value": nested}]
        shapes = [
            {"value": None, "name": inner},
            {"value": [], "key": inner},
            {"id": inner},
            {},
        ]
        return self.pick(
            [[inner, self.vin_field(depth + 1)]] * 3 + [nested, {"key": inner}, *shapes]
        )

    def fields(self):
        def make_option(name, values):
            return (
                {name: self.pick([*values, 5])}
                if self.chance(0.9)
                else self.pick(["Open", []])
            )

        link = {
            "fields": {
                "summary": self.pick([*FRS_CODES, *FRS_CODES[:2] * 4, "FRS.", None, 7])
            }
        }
        fields = {
            "summary": self.pick([*SUMMARIES, 3, ["x"]]),
            "customfield_17433": self.pick(
                ["2026-03-20T22:29:00.000+0700", "TBD", None, 2026]
            ),
            "customfield_17403": (
                link if self.chance(0.9) else self.pick([FRS_CODES[0], {"fields": 1}])
            ),
            "customfield_13600": self.pick(SUFFIXES),
            "customfield_11731": self.vin_field(),
            "customfield_10226": make_option("value", SEVERITIES),
            "customfield_10800": make_option("value", PROGRAMS),
            "status": make_option("name", STATUSES),
            self.pick(["labels", "Summary", ""]): 1e3,
        }
        return {name: value for name, value in fields.items() if self.chance(0.95)}

    def raw_issues(self):
        for record_id in range(500):
            payload = json.dumps(self.fields(), ensure_ascii=self.chance(0.5))
            if self.chance(0.12):
                duplicate_key_json = '{"status":[],' + payload[1:]
                payload = self.pick(
                    [
                        None,
                        "",
                        "[]",
                        "null",
                        "{}",
                        payload[:-9],
                        f"{payload} x",
                        duplicate_key_json,
                    ]
                )
            yield record_id, self.pick(
                ["s", "s", "S", " s"]
            ), self.time(), self.key(), payload

    def search_pages(self):
        page_id = 0
        for pull_id in range(30):
            count = 150 if pull_id == 0 else self.random.randrange(12)
            issues = [
                {"key": self.key(), "fields": self.fields()} for _ in range(count)
            ]
            malformed = [None, 1, {}, {"key": 7}]
            issues = [
                issue if self.chance(0.93) else self.pick(malformed) for issue in issues
            ]
            total = self.pick([count] * 4 + [None, str(count), count + 3, 1.0, True])
            start = 0
            while start <= count:
                page_size = self.random.randrange(1, 6)
                page_issues = issues[start : start + page_size] or self.pick([[], "x"])
                page = {"total": total, "issues": page_issues}
                attempts = [(start, 200, json.dumps(page))]
                if self.chance(0.3):
                    attempts.insert(0, (start, 503, ""))
                if self.chance(0.3):
                    attempts.insert(
                        0, (start + 1, 200, json.dumps({"issues": issues[:2]}))
                    )
                if pull_id and self.chance(0.12):
                    failure = self.pick(
                        [(None, None), (429, "{}"), (200, "<html>"), (200, "[]")]
                    )
                    attempts = self.pick(
                        [[], [*attempts, (start, *failure)], [(start, *failure)]]
                    )
                for offset, status, body in attempts:
                    page_id += 1
                    yield page_id, pull_id, self.pick(
                        "xxxy"
                    ), offset, START, status, body
                start = count + 1 if start == count else min(start + page_size, count)

    def allowlist_files(self):
        malformed = [
            "",
            "\n\n",
            "1. 7",
            "VIN: A\n\n1. FRS.",
            "VIN: A\nnote\n1.",
            "VIN:  ",
            MARK * 2,
        ]
        texts = [*malformed, "VIN: B\nVIN: A\nVIN: b\nVIN: C\n1. 7"]
        for _ in range(14):
            lines = []
            for vin in self.random.sample(VIN_SAMPLES, 2):
                lines += [
                    self.pick(["VIN: ", "vin :", f"Vin{WIDE}:\xa0"]) + vin.lower(),
                    " \t",
                ]
                prefixes = [
                    "1. ",
                    "\x1f22.",
                    "\N{FULLWIDTH DIGIT TWO}. ",
                    f"3.{ODD_BREAK}",
                ]
                lines += [self.pick(prefixes) + self.pick(FRS_CODES)] * self.pick(
                    [1, 2]
                )
            texts.append(
                self.pick(["", MARK]) + self.pick(["\n", "\r", "\r\n"]).join(lines)
            )
        for file_id, text in enumerate(texts):
            team = "only faults" if file_id < 2 else self.pick(["t", "t", "T", ""])
            yield file_id, team, date(2026, 1, self.random.randrange(1, 5)), text

    def issue_csv_files(self):
        yield from [
            (0, "empty", ""),
            (1, "mark", MARK),
            (2, "bare", "Key,Summary,Program\r\n"),
        ]
        yield 3, "blank", '\n\nSummary\n""\n \n'
        yield 4, "sound", 'Key,"Summary",Program\nK-1,5" screen,A'
        for file_id in range(5, 16):
            column_names = [*HEADERS, "Summary", "key", "Note"]
            header = self.random.sample(column_names, self.pick([7, 12, 12]))
            buffer = io.StringIO()
            quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            writer = csv.writer(
                buffer, quoting=quoting, lineterminator=self.pick(["\n", "\r\n"])
            )
            writer.writerow(header)
            for issue in self.random.sample(self.issues, 60 if file_id == 5 else 12):
                values = dict(zip(HEADERS, issue[1:]))
                record = [values.pop(name, "05") for name in header]
                writer.writerow(
                    self.pick([record] * 6 + [record[:3], [*record, "more"], []])
                )
            yield file_id, "sheet", self.pick(["", MARK]) + buffer.getvalue()

    def _issues(self):
        def make_found_datetime():
            malformed = [
                "2026-02-30 1",
                "0000-01-01",
                "2026-4-1",
                "01/02/2026",
                " 2026-01-01",
                "",
                None,
            ]
            return (
                self.pick(malformed)
                if self.chance(0.1)
                else f"{self.time(100):%Y-%m-%d %H:%M}GMT+7"
            )

        choices = (["01.02", "01.03", " 01.03", "", None], ["4", "", None], SEVERITIES)
        choices += ([*VIN_SAMPLES, " rig1", " ", None], STATUSES, PROGRAMS)
        return [
            (
                source_row,
                self.key(),
                self.pick(SUMMARIES),
                make_found_datetime(),
                *map(self.pick, choices),
            )
            for source_row in [-3, *range(0, 700, 2), 2**40]
        ]

    def issue_rows(self):
        return self.issues

    def issue_vectors(self):
        issue_refs = [issue for issue in self.issues if self.chance(0.95)]
        issue_refs += (
            [self.issues[5]] * 30 + [(None, "K-1", "x")] * 9 + [(1, "K-1", "x")] * 2
        )
        for vector_row, (source_row, key, summary, *_) in enumerate(issue_refs):
            key = key if self.chance(0.95) else self.pick([None, f"{key} "])
            summary = (
                summary
                if self.chance(0.9)
                else self.pick([None, f" {summary}", "edited"])
            )
            yield vector_row, source_row, key, summary, self.vector()

    def complaints(self):
        for complaint_id in range(120):
            reported_at = self.time(150) if self.chance(0.9) else None
            text_fields = map(
                self.pick,
                ([*PROGRAMS, "unknown"], [*VIN_SAMPLES, "rig1 ", "", None], SUMMARIES),
            )
            yield from [
                (complaint_id, reported_at, *text_fields, self.vector())
            ] * self.pick([1, 1, 1, 3])

    def duplicate_reviews(self):
        pairs = [(self.key(), self.key()) for _ in range(110)]
        for review_id in range(160):
            keys = self.random.sample(self.pick(pairs), 2)
            row = (review_id, *keys, self.pick([True, True, False, None]), self.time(2))
            yield from [row] * self.pick([1, 1, 2])

    def embeddings(self):
        return [
            (3 * i - 20, self.vector(), self.pick([0, 0, 1, None])) for i in range(90)
        ]
