"""Reference implementations of the non-vector queries, one method per query."""

import csv
import io
import json
import re
from collections import Counter
from datetime import timedelta
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force.values import (
    Row,
    at,
    code,
    day,
    group_by,
    parse_json_object,
    week_start,
    program,
    strip,
    ticket,
    vin,
)

HEADERS = "Key,Summary,Found datetime,FRS,TPV,Severity,VIN,Status,Program".split(",")
SHEET = "issue_key summary found_datetime frs tpv severity vin status program".split()
TEXT_COLUMNS = "summary found_datetime frs tpv severity status program".split()


def pick(row, columns):
    return tuple(getattr(row, column) for column in columns)


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


class Tickets:
    def __init__(self, data_dir):
        self.folder = str(data_dir)
        self.table = cache(self._read)

    def _read(self, name):
        return [
            Row(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    # Downloads

    @cached_property
    def pulls(self):
        by_pull = group_by(self.table("search_pages"), lambda page: page.pull_id)
        return [
            self._replay(sorted(by_pull[p], key=lambda r: r.page_id))
            for p in sorted(by_pull)
        ]

    @staticmethod
    def _replay(attempts):
        latest_by_offset = {page.start_at: page for page in attempts}
        issues, pages_read, outcome = [], 0, None
        while outcome is None:
            page = latest_by_offset.get(len(issues))
            if page is None:
                outcome = "missing_page"
            elif page.http_status is None or page.http_status >= 400:
                outcome = "http_error"
            elif (body := parse_json_object(page.body)) is None:
                outcome = "bad_body"
            else:
                batch = body["issues"] if isinstance(body.get("issues"), list) else []
                issues += [(page.page_id, issue) for issue in batch]
                pages_read += 1
                if not batch or (
                    type(body.get("total")) is int and len(issues) >= body["total"]
                ):
                    outcome = "complete"
        return attempts[-1] | dict(
            outcome=outcome, read=pages_read, issues=issues, tries=len(attempts)
        )

    def pull_status(self):
        return [
            (p.pull_id, p.outcome, p.read, len(p.issues), p.tries) for p in self.pulls
        ]

    def download_issues(self):
        def get_issue_key(issue):
            value = at(issue, "key")
            return (
                value if value is None or isinstance(value, str) else json.dumps(value)
            )

        return [
            (pull.pull_id, offset, page_id, get_issue_key(issue), at(issue, "fields"))
            for pull in self.pulls
            if pull.outcome == "complete"
            for offset, (page_id, issue) in enumerate(pull.issues)
        ]

    @cached_property
    def landed(self):
        return [
            Row(pull_id=pull_id, offset=offset, issue_key=key, **ticket(fields))
            for pull_id, offset, _, key, fields in self.download_issues()
        ]

    def pull_changes(self):
        by_pull = group_by(
            (t for t in self.landed if strip(t.issue_key)), lambda t: t.pull_id
        )
        complete_pulls = [pull for pull in self.pulls if pull.outcome == "complete"]
        for search_pulls in group_by(
            complete_pulls, lambda pull: pull.search_name
        ).values():
            for previous, current in zip(search_pulls, search_pulls[1:]):
                old_by_key = {strip(t.issue_key): t for t in by_pull[previous.pull_id]}
                new_by_key = {strip(t.issue_key): t for t in by_pull[current.pull_id]}
                for key in {*old_by_key, *new_by_key}:
                    old = old_by_key.get(key)
                    new = new_by_key.get(key)
                    if not (
                        old
                        and new
                        and pick(old, TEXT_COLUMNS) == pick(new, TEXT_COLUMNS)
                    ):
                        change = (
                            "changed" if old and new else "added" if new else "removed"
                        )
                        statuses = old and old.status, new and new.status
                        yield current.pull_id, key, previous.pull_id, change, *statuses

    # Allowlists

    @cached_property
    def lines(self):
        parsed = []
        for file in self.table("allowlist_files"):
            text = file.file_text.removeprefix("\N{BYTE ORDER MARK}")
            section_vin = None
            for line_number, line in enumerate(
                map(strip, re.split(r"\r\n|\r|\n", text)), start=1
            ):
                label, _, raw_vin = line.partition(":")
                entry_number, _, raw_frs = line.partition(".")
                if raw_vin and vin(label) == "VIN":
                    section_vin = vin(raw_vin)
                    parsed.append(
                        (file.file_id, line_number, "header", section_vin, None)
                    )
                elif raw_frs and entry_number.isdecimal():
                    parsed.append(
                        (file.file_id, line_number, "entry", section_vin, code(raw_frs))
                    )
                elif line:
                    parsed.append(
                        (file.file_id, line_number, "unrecognised", section_vin, None)
                    )
        return parsed

    def allowlist_lines(self):
        return self.lines

    def allowlist_errors(self):
        by_file = group_by(self.lines, lambda line: line[0])
        for file in self.table("allowlist_files"):
            lines = by_file[file.file_id]
            checked_vins = {section_vin for *_, section_vin, frs in lines if frs}
            if not any(line[2] == "header" for line in lines):
                yield file.file_id, 0, "no_vin", None
            for _, line_number, kind, section_vin, frs in lines:
                if kind == "unrecognised":
                    yield file.file_id, line_number, "unrecognised_line", section_vin
                elif section_vin is None:
                    yield file.file_id, line_number, "entry_before_vin", None
                elif frs == "":
                    yield file.file_id, line_number, "empty_frs", section_vin
                elif section_vin not in checked_vins:
                    checked_vins.add(section_vin)
                    yield file.file_id, line_number, "vin_without_entry", section_vin

    @cached_property
    def accepted(self):
        files = self.table("allowlist_files")
        rejected_ids = {error[0] for error in self.allowlist_errors()}
        entries = group_by(
            (line for line in self.lines if line[2] == "entry"), lambda e: e[0]
        )
        return [
            file | {"pairs": {entry[3:] for entry in entries[file.file_id]}}
            for file in sorted(files, key=lambda f: (f.listed_on, f.file_id))
            if file.file_id not in rejected_ids
        ]

    @cached_property
    def allowed(self):
        return group_by(
            ((p, f) for f in self.accepted for p in f.pairs), lambda item: item[0]
        )

    @cached_property
    def codes_per_vin(self):
        return Counter(listed_vin for listed_vin, _ in self.allowed)

    def allowlist_load(self):
        for pair, listings in self.allowed.items():
            yield *pair, len(listings), listings[-1][1].listed_on, self.codes_per_vin[
                pair[0]
            ]

    def allowlist_totals(self):
        files = self.table("allowlist_files")
        teams = {file.team for file in files}
        for scope, name, scope_teams in [
            ("all", "", teams),
            *(("team", t, {t}) for t in teams),
        ]:
            count = sum(file.team in scope_teams for file in files)
            accepted = [file for file in self.accepted if file.team in scope_teams]
            pairs = {pair for file in accepted for pair in file.pairs}
            yield scope, name, count, count - len(accepted), len(pairs), len(
                {v for v, _ in pairs}
            )

    def allowlist_changes(self):
        for team_files in group_by(self.accepted, lambda file: file.team).values():
            for old, new in zip(team_files, team_files[1:]):
                for pair in old.pairs ^ new.pairs:
                    change = "added" if pair in new.pairs else "dropped"
                    yield new.file_id, *pair, new.team, new.listed_on, old.file_id, change

    # Fetched tickets

    def matches(self, issue):
        codes = (
            {issue.frs, code(f"{issue.frs}.{issue.tpv}")}
            if issue.frs and issue.tpv
            else {issue.frs}
        )
        return sorted(
            (v, c) for v in issue.vins for c in codes if (v, c) in self.allowed
        )

    def sheet_row(self, issue):
        matched = issue | dict(zip(("vin", "frs"), self.matches(issue)[0]))
        return tuple(value or "" for value in pick(matched, SHEET))

    @cached_property
    def fetched(self):
        records = sorted(
            self.table("raw_issues"), key=lambda r: (r.fetched_at, r.record_id)
        )
        return [
            record | ticket(parse_json_object(record.fields_json)) for record in records
        ]

    @cached_property
    def fetches_by_key(self):
        valid_fetches = (t for t in self.fetched if t.readable and strip(t.issue_key))
        return group_by(valid_fetches, lambda t: strip(t.issue_key))

    def ingest_multi(self):
        matched = [t for t in self.landed if self.matches(t)]
        return [
            (index, t.pull_id, t.offset, *self.sheet_row(t))
            for index, t in enumerate(matched)
        ]

    def ingest_strict(self):
        for t in self.landed:
            values = pick(
                t | {"vin": t.whole_vin}, [name for name in SHEET if name != "tpv"]
            )
            is_allowed = (t.whole_vin, t.frs) in self.allowed
            yield t.pull_id, t.offset, is_allowed, *(value or "" for value in values)

    def issue_fields(self):
        return [
            (t.record_id, t.issue_key, *pick(t, TEXT_COLUMNS)) for t in self.fetched
        ]

    def issue_vins(self):
        return [
            (t.record_id, issue_vin, t.issue_key)
            for t in self.fetched
            for issue_vin in t.vins
        ]

    def issue_matches(self):
        for t in self.fetched:
            for rank, pair in enumerate(self.matches(t)):
                yield t.record_id, *pair, pair[1] != t.frs, rank == 0

    def field_shapes(self):
        types = {
            type(None): "null",
            bool: "boolean",
            str: "string",
            list: "list",
            dict: "object",
        }
        rows = []
        for t in self.fetched:
            fields = (parse_json_object(t.fields_json) or {}).items()
            field_types = [
                (name, types.get(type(value), "number")) for name, value in fields
            ]
            for field_type in field_types if t.readable else [("", "unreadable")]:
                rows.append(
                    ((t.fetched_at.date().replace(day=1), *field_type), t.record_id)
                )
        return [
            (*key, len(g), min(g)[1])
            for key, g in group_by(rows, lambda row: row[0]).items()
        ]

    def retention_counts(self):
        for search_name, tickets in group_by(
            self.fetched, lambda t: t.search_name
        ).items():
            strict_ids = {
                t.record_id for t in tickets if (t.whole_vin, t.frs) in self.allowed
            }
            matched = [t for t in tickets if self.matches(t)]
            via_tpv = {t.record_id: self.matches(t)[0][1] != t.frs for t in matched}
            counts = (
                len(tickets),
                len(strict_ids),
                len(tickets) - len(strict_ids),
                len(via_tpv),
            )
            yield search_name, *counts, sum(via_tpv.values()), len(
                via_tpv.keys() - strict_ids
            )

    def reject_reasons(self):
        for t in self.fetched:
            checks = {
                "unreadable": t.readable,
                "no_vin": t.vins,
                "no_frs": t.frs,
                "vin_not_listed": any(
                    issue_vin in self.codes_per_vin for issue_vin in t.vins
                ),
                "frs_not_listed": self.matches(t),
            }
            if reasons := [reason for reason, passed in checks.items() if not passed]:
                yield t.record_id, t.issue_key, reasons[0]

    @staticmethod
    def _demand(tickets):
        keys = {strip(t.issue_key) for t in tickets} - {""}
        return len(keys), max((t.fetched_at for t in tickets), default=None)

    def allowlist_usage(self):
        by_pair = group_by(
            ((p, t) for t in self.fetched for p in self.matches(t)), lambda m: m[0]
        )
        for pair in self.allowed:
            tickets = [t for _, t in by_pair[pair]]
            first_match_count = sum(self.matches(t)[0] == pair for t in tickets)
            yield *pair, len(tickets), first_match_count, *self._demand(tickets)

    def unlisted_pairs(self):
        unmatched = [
            t | {"vin": v} for t in self.fetched if not self.matches(t) for v in t.vins
        ]
        for pair, tickets in group_by(unmatched, lambda t: (t.vin, t.frs)).items():
            if pair[1]:
                yield *pair, len(tickets), *self._demand(tickets), pair[
                    0
                ] in self.codes_per_vin

    def vin_typo_matches(self):
        listed = self.codes_per_vin
        for issue_vin, record_count in Counter(
            v for t in self.fetched for v in t.vins
        ).items():
            candidates = (
                []
                if issue_vin in listed
                else [v for v in listed if is_one_edit_apart(issue_vin, v)]
            )
            yield from (
                (issue_vin, v, record_count, len(candidates)) for v in candidates
            )

    def status_history(self):
        for key, fetches in self.fetches_by_key.items():
            runs = []
            for t in (t for t in fetches if t.status is not None):
                if not runs or runs[-1][0].status != t.status:
                    runs.append([])
                runs[-1].append(t)
            for version, run in enumerate(runs, start=1):
                valid_to = runs[version][0].fetched_at if version < len(runs) else None
                yield key, version, run[0].status, run[0].fetched_at, valid_to, len(run)

    def open_backlog(self):
        program_by_key, entered_on, previous = {}, {}, {}
        fetches = [
            (key, t) for key, history in self.fetches_by_key.items() for t in history
        ]
        for fetch_date, batch in sorted(
            group_by(fetches, lambda f: f[1].fetched_at.date()).items()
        ):
            for key, t in batch:
                is_open = t.status not in ("Resolved", "Closed", "Rejected")
                program_by_key[key] = program(t.program) if is_open else None
            current = {
                name: set(keys)
                for name, keys in group_by(program_by_key, program_by_key.get).items()
                if name
            }
            for name in {*previous, *current}:
                old, new = previous.get(name, set()), current.get(name, set())
                entered_on |= dict.fromkeys(new - old, fetch_date)
                ages = [(fetch_date - entered_on[key]).days for key in new]
                if old != new:
                    mean_age = sum(ages) / len(ages) if ages else None
                    yield name, fetch_date, len(new - old), len(old - new), len(
                        new
                    ), mean_age
            previous = current

    def resolution_times(self):
        spans = []
        terminal_statuses = ("Resolved", "Closed", "Rejected")
        for fetches in self.fetches_by_key.values():
            history = [t for t in fetches if t.status is not None]
            while history and history[0].status in terminal_statuses:
                history.pop(0)
            if history:
                last = next(
                    (t for t in history if t.status in terminal_statuses), history[-1]
                )
                days = (last.fetched_at.date() - history[0].fetched_at.date()).days
                spans.append(
                    (
                        program(history[0].program),
                        days,
                        last.status in terminal_statuses,
                    )
                )
        for name, cohort in group_by(spans, lambda span: span[0]).items():
            survival = 1.0
            for days in sorted({span[1] for span in cohort}):
                at_risk = sum(span[1] >= days for span in cohort)
                resolved, censored = (
                    cohort.count((name, days, ended)) for ended in (True, False)
                )
                survival *= 1 - resolved / at_risk
                yield name, days, at_risk, resolved, censored, survival

    def upsert_issues(self):
        for key in {*self.current_issues, *self.fetches_by_key}:
            row = self.current_issues.get(key)
            stored = row and tuple(value or "" for value in pick(row, SHEET[1:]))
            latest = self.fetches_by_key.get(key, [None])[-1]
            if latest and self.matches(latest):
                new = self.sheet_row(latest)[1:]
                yield key, *new, (
                    "unchanged" if new == stored else "updated" if row else "inserted"
                )
            elif row:
                yield key, *stored, "deleted" if latest else "unchanged"

    def vehicle_counts(self):
        rows = [
            t | {"period": p}
            for t in self.fetched
            for p in (f"{t.fetched_at:%Y-%m}", "all")
        ]
        for key, tickets in group_by(
            rows, lambda t: (program(t.program), t.period)
        ).items():
            vehicles = {issue_vin for t in tickets for issue_vin in t.vins}
            yield *key, len(tickets), self._demand(tickets)[0], len(vehicles)

    # CSV files and the issue table

    @cached_property
    def sheets(self):
        parsed = {}
        for file in self.table("issue_csv_files"):
            buffer = io.StringIO(
                file.file_text.removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            padded = [record + [""] * len(header) for record in records]
            rows = [
                [r[header.index(h)] if h in header else None for h in HEADERS]
                for r in padded
            ]
            parsed[file.file_id] = header, rows
        return parsed

    def read_issue_csv(self):
        for file_id, (_, rows) in self.sheets.items():
            yield from (
                (file_id, row_index, *row) for row_index, row in enumerate(rows)
            )

    def merge_issue_csv(self):
        for row_index, row in enumerate(sorted(self.read_issue_csv())):
            yield row_index, *(value or "" for value in row[2:])

    def check_issue_csv(self):
        for file_id, (header, rows) in self.sheets.items():
            keys = [strip(row[0]) for row in rows if strip(row[1])]
            missing = ", ".join(
                h for h in ("Key", "Program", "Summary") if h not in header
            )
            is_valid = bool(keys) and all(keys) and not missing
            yield file_id, len(rows), len(keys), keys.count(""), missing, bool(
                keys
            ), is_valid

    def sheet_summaries(self):
        return [
            (*row[:3], strip(row[3])) for row in self.read_issue_csv() if strip(row[3])
        ]

    def write_issue_csv(self):
        for row in self.table("issue_rows"):
            csv.writer(buffer := io.StringIO()).writerow(pick(row, SHEET))
            yield row.source_row, buffer.getvalue().removesuffix("\r\n")

    @cached_property
    def issues(self):
        return sorted(self.table("issue_rows"), key=lambda row: row.source_row)

    @cached_property
    def current_issues(self):
        return {
            strip(row.issue_key): row for row in self.issues if strip(row.issue_key)
        }

    def program_trends(self):
        dated = [row for row in self.current_issues.values() if day(row.found_datetime)]
        counts = Counter(
            (program(r.program), week_start(day(r.found_datetime))) for r in dated
        )
        totals = Counter(week for _, week in counts.elements())
        for (name, week), count in counts.items():
            trailing_counts = [
                counts[name, week - timedelta(weeks=lag)] for lag in range(4)
            ]
            yield name, week, count, trailing_counts[1], sum(
                trailing_counts
            ), count / totals[week]

    def issue_rollup(self):
        rows = [
            row
            | {
                "path": (program(row.program), strip(row.severity), strip(row.status))[
                    :depth
                ]
            }
            for row in self.current_issues.values()
            for depth in range(4)
        ]
        for path, group in group_by(rows, lambda row: row.path).items():
            vehicles = {vin(row.vin) for row in group} - {""}
            yield len(path), *(*path, "<All>", "<All>", "<All>")[:3], len(group), len(
                vehicles
            )

    def same_summary_groups(self):
        rows = [
            row for row in self.issues if strip(row.issue_key) and strip(row.summary)
        ]
        groups = group_by(
            rows, lambda r: (program(r.program), " ".join(r.summary.lower().split()))
        )
        for key, group in groups.items():
            issue_keys = [strip(row.issue_key) for row in group]
            if len(set(issue_keys)) > 1:
                yield *key, len(set(issue_keys)), len(group), group[
                    0
                ].source_row, issue_keys[0]

    def draft_allowlist(self):
        for vehicle, rows in group_by(self.issues, lambda row: vin(row.vin)).items():
            candidates = []
            for frs, group in sorted(group_by(rows, lambda row: code(row.frs)).items()):
                dates = {day(row.found_datetime) for row in group} - {None}
                if dates and frs and vehicle and not re.search("[\r\n]", vehicle):
                    candidates.append((vehicle, frs, max(dates), len(group)))
            latest = sorted(candidates, key=lambda entry: entry[2], reverse=True)[:2]
            yield from ((*entry, rank) for rank, entry in enumerate(latest, start=1))

    # Streaming queries

    def stream_pull_status(self):
        return self.pull_status()

    def stream_ingest(self):
        return [
            (t.record_id, *self.sheet_row(t)) for t in self.fetched if self.matches(t)
        ]

    def stream_daily_counts(self):
        groups = group_by(
            self.fetched, lambda t: (t.fetched_at.date(), program(t.program))
        )
        for key, tickets in groups.items():
            matched_count = sum(bool(self.matches(t)) for t in tickets)
            yield *key, len(tickets), matched_count, len(tickets) - matched_count

    def stream_latest_issues(self):
        columns = "record_id fetched_at summary frs severity status program".split()
        return [
            (key, *pick(rows[-1], columns), len(rows))
            for key, rows in self.fetches_by_key.items()
        ]

    @cached_property
    def complaints(self):
        by_id = {row.complaint_id: row for row in self.table("complaints")}
        return [
            by_id[i] | {"id": i, "program": program(by_id[i].program)}
            for i in sorted(by_id)
        ]

    def stream_complaint_episodes(self):
        valid_complaints = [c for c in self.complaints if c.reported_at and vin(c.vin)]
        for vehicle, group in group_by(valid_complaints, lambda c: vin(c.vin)).items():
            episodes = []
            for event_time in sorted(c.reported_at for c in group):
                if not episodes or event_time - episodes[-1][-1] > timedelta(days=7):
                    episodes.append([])
                episodes[-1].append(event_time)
            yield from ((vehicle, e[0], e[-1], len(e)) for e in episodes if len(e) > 1)
