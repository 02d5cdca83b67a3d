"""Detect licence statements with prioritised rules, evaluated as one SQL expression per row.

A rule is evaluated only if the text contains its keyword, and only at positions where its first
word occurs. Most texts therefore skip rule matching entirely, and none is scanned once per rule.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ticketloom.errors import require_columns
from ticketloom.llm.corpus import sql_let, with_struct_fields
from ticketloom.llm.license_rules import (
    CONFIDENCE,
    MAX_MATCH_WORDS,
    NO_LABEL,
    RULES,
    LicenseRule,
)

_WORDS_SQL = r"regexp_extract_all(lower(coalesce(text, '')), r'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+', 0)"
_RULE_SCHEMA = """number int, label string, priority int, confidence double,
    keyword string, opener string, pattern string"""

_MATCH_SQL = sql_let(
    """named_struct('rule', rule.number, 'label', rule.label, 'priority', rule.priority,
        'confidence', rule.confidence, 'phrase', phrase, 'start', start,
        'stop', start + size(split(phrase, ' ')))""",
    phrase="regexp_extract(ahead, rule.pattern, 0)",
)
# Matches of the candidate rules (``tried``) that begin at word index ``start``.
_MATCHES_AT_POSITION_SQL = sql_let(
    f"filter(transform(opened, rule -> {_MATCH_SQL}), found -> found.phrase != '')",
    opened="filter(tried, rule -> rule.opener = words[start])",
    ahead=f"array_join(slice(words, start + 1, {MAX_MATCH_WORDS}), ' ') || ' '",
)
_MATCHES_SQL = sql_let(
    f"transform(filter(places, i -> i >= 0), start -> {_MATCHES_AT_POSITION_SQL})",
    openers="array_distinct(tried.opener)",
    places="transform(words, (word, i) -> if(array_contains(openers, word), i, -1))",
)
# Matches are ordered by start position, so only nearby entries need to be checked for overlap.
_SUPPRESSED_SQL = f"""exists(
    flatten(slice(matches, greatest(place - {MAX_MATCH_WORDS}, 0) + 1, {2 * MAX_MATCH_WORDS + 1})),
    rival -> CASE
        WHEN rival.priority != own.priority
            THEN rival.priority > own.priority AND rival.start < own.stop AND own.start < rival.stop
        WHEN rival.start = own.start AND rival.stop = own.stop THEN rival.rule < own.rule
        ELSE rival.start <= own.start AND own.stop <= rival.stop
    END)"""
_DETECTIONS_SQL = f"""flatten(transform(matches, (here, place) -> transform(here, own -> named_struct(
    'rule', own.rule, 'label', own.label, 'confidence', own.confidence, 'phrase', own.phrase,
    'start', own.start, 'stop', own.stop, 'suppressed', {_SUPPRESSED_SQL}))))"""


def with_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Match the rules against the full text of each document, without a shuffle.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. A match is
    suppressed by an overlapping match of higher priority, or by a match of the same kind that
    contains it. Null or empty text has no words and no matches. Rows with a null or duplicate id
    each get a result, empty input produces empty output, and result columns overwrite existing
    columns of the same name.

    Returns:
        The documents with ``n_words`` and
        ``detections``: every match in order, with its ``rule`` index, ``label``, ``confidence``,
        matched ``phrase``, word offsets ``start`` and ``stop`` (exclusive), and a ``suppressed``
        flag.
        ``licenses``: the sorted, distinct labels of unsuppressed matches, excluding denials.
        ``license_score``: the highest confidence among those matches, or 0.
    """
    require_columns(docs, "documents", "text")
    keywords_sql = _sql_literal(
        sorted({rule.keyword for rule in rules}), "array<string>"
    )
    rules_sql = _sql_literal(
        [_rule_to_row(*indexed_rule) for indexed_rule in enumerate(rules)],
        f"array<struct<{_RULE_SCHEMA}>>",
    )
    candidate_rules_sql = (
        f"filter({rules_sql}, rule -> array_contains(present, rule.keyword))"
    )
    scan_sql = sql_let(
        """named_struct(
            'n_words', bigint(size(words)),
            'detections', detections,
            'licenses', sort_array(array_distinct(standing.label)),
            'license_score', coalesce(array_max(standing.confidence), 0D))""",
        words=_WORDS_SQL,
        present=f"array_intersect(words, {keywords_sql})",
        tried=f"if(size(present) = 0, array(), {candidate_rules_sql})",
        matches=f"if(size(tried) = 0, array(), {_MATCHES_SQL})",
        detections=_DETECTIONS_SQL,
        standing=f"filter(detections, own -> NOT own.suppressed AND own.label != '{NO_LABEL}')",
    )
    return with_struct_fields(docs, expr(scan_sql))


def _rule_to_row(index: int, rule: LicenseRule) -> dict:
    return {
        "number": index,
        "label": rule.label,
        "priority": list(CONFIDENCE).index(rule.kind),
        "confidence": CONFIDENCE[rule.kind],
        "keyword": rule.keyword,
        "opener": rule.pattern.replace("(", " ").split()[0],
        "pattern": f"^(?:{rule.pattern})(?= )",
    }


def _sql_literal(value: list, data_type: str) -> str:
    """Return SQL for a nested constant, which the optimiser evaluates once."""
    escaped_json = json.dumps(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"from_json('{escaped_json}', '{data_type}')"
