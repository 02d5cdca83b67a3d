"""Value normalization and row helpers for the reference implementations."""

import json
import math
from collections import defaultdict
from datetime import date, timedelta
from types import SimpleNamespace

import regex


class Row(SimpleNamespace):
    """A record with attribute access. ``row | {...}`` returns a copy with updated fields."""

    def __or__(self, updates):
        return Row(**(vars(self) | updates))


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def strip(text):
    return (text or "").strip()


def vin(text):
    return strip(text).upper()


def code(text):
    return "".join(vin(text).removeprefix("FRS").split()).strip(".")


def program(text):
    return strip(text) or "<Missing Program>"


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def local_summary(text):
    return regex.match(r"(?:[^\[/]|(\[(?:[^\[\]]|(?1))*+\]?))*+", text)[0].strip()


def day(text):
    if regex.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or ""):
        try:
            return date.fromisoformat(text[:10])
        except ValueError:
            return None
    return None


def week_start(date_value):
    return date_value - timedelta(date_value.weekday())


def usable(vector):
    is_finite = vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )
    return is_finite and len(vector) == 64 and any(vector)


def parse_json_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def at(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_string_at_path(value, *path):
    result = at(value, *path)
    return result if isinstance(result, str) else None


def to_text(value):
    if isinstance(value, str) or not value:
        return value or ""
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def extract_vins(field):
    stack, vins = [field], set()
    while stack:
        match node := stack.pop():
            case list():
                stack += node
            case dict():
                candidates = [node.get(key) for key in ("value", "name", "key")]
                stack += [value for value in candidates if value is not None][:1]
            case _:
                vins.add(vin(to_text(node)))
    return vins - {""}


def ticket(fields):
    """Extract and normalize a ticket's field values."""
    found_datetime = get_string_at_path(fields, "customfield_17433") or ""
    return {
        "readable": isinstance(fields, dict),
        "summary": local_summary(get_string_at_path(fields, "summary") or ""),
        "found_datetime": found_datetime.replace("T", " ").replace(
            ".000+0700", "GMT+7"
        ),
        "frs": code(to_text(at(fields, "customfield_17403", "fields", "summary"))),
        "tpv": code(to_text(at(fields, "customfield_13600"))),
        "severity": get_string_at_path(fields, "customfield_10226", "value"),
        "status": get_string_at_path(fields, "status", "name"),
        "program": get_string_at_path(fields, "customfield_10800", "value"),
        "vins": extract_vins(at(fields, "customfield_11731")),
        "whole_vin": vin(to_text(at(fields, "customfield_11731"))),
    }
