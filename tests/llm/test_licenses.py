"""Tests for license detection rules, prefiltering and overlap resolution."""

import random
import re

from tests.llm.brute_force import normalized_words
from tests.llm.support import collect_by_id, documents, read_texts_by_id
from ticketloom.llm import queries
from ticketloom.llm.license_rules import CONFIDENCE, MAX_MATCH_WORDS, RULES
from ticketloom.llm.licenses import with_licenses

PATTERNS = [re.compile(f"(?:{rule.pattern})(?= )") for rule in RULES]
PRIORITIES = [list(CONFIDENCE).index(rule.kind) for rule in RULES]

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser General Public License v2.1.": ["lgpl-2.1"],
    "Licensed under CC BY-NC-SA 4.0. Photo: CC BY.": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "© 2021 Nobody. TOUS DROITS RÉSERVÉS.": ["all-rights-reserved", "copyright"],
    "This file is not licensed under the GNU General Public License.": [],
    "It is GPL-compatible. We submit licenses.": [],
}


def detections(text):
    """Return (rule, start, stop, suppressed) per match, trying every rule at every word with no prefilter."""
    words = normalized_words(text)
    normalized_text = " ".join(words) + " "
    candidates = []
    offset = 0
    for start, word in enumerate(words):
        for rule_index, pattern in enumerate(PATTERNS):
            if match := pattern.match(normalized_text, offset):
                candidates.append((rule_index, start, start + len(match[0].split())))
        offset += len(word) + 1

    def suppresses(other, target):
        (rule, start, stop), (target_rule, target_start, target_stop) = other, target
        if PRIORITIES[rule] != PRIORITIES[target_rule]:
            return (
                PRIORITIES[rule] > PRIORITIES[target_rule]
                and start < target_stop
                and target_start < stop
            )
        if (start, stop) == (target_start, target_stop):
            return rule < target_rule
        return start <= target_start and target_stop <= stop

    return [
        (*target, any(suppresses(other, target) for other in candidates))
        for target in candidates
    ]


def example(pattern, rng):
    """Generate random text matching a rule's pattern. Supports only the simple syntax the rules use."""
    text = pattern.replace("[^ ]+", "thing").replace("{0,8}", "?")
    text = re.sub(r"\[(\w)[^\]]*\]", r"\1", text)
    while "(" in text:
        text = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda m: rng.choice(m[1].split("|") + [""] * len(m[2])),
            text,
        )
    return re.sub(r"(.)\?", lambda m: rng.choice([m[1], ""]), text)


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(1)
    texts = [example(rule.pattern, rng) for rule in RULES * 3]
    assert (
        len(RULES) >= 200
        and max(len(text.split()) for text in texts) <= MAX_MATCH_WORDS
    )
    texts += [" ".join(rng.sample(texts, 6)) for _ in range(60)]
    actual = collect_by_id(with_licenses(documents(spark, texts)), "detections")
    for doc_id, text in enumerate(texts):
        assert [
            (d.rule, d.start, d.stop, d.suppressed) for d in actual[doc_id]
        ] == detections(text)
    assert all(
        doc_id in {d.rule for d in actual[doc_id]} for doc_id in range(len(RULES))
    )


def test_most_specific_match_takes_precedence(spark):
    actual = collect_by_id(
        with_licenses(documents(spark, list(NOTICES))), "licenses", "license_score"
    )
    assert [actual[doc_id][0] for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )
    assert all(bool(labels) == (0 < score <= 1) for labels, score in actual.values())


def test_handles_long_text_with_many_notices(spark):
    result = with_licenses(documents(spark, ["CC BY " * 20_000 + "apache license"]))
    actual = result.selectExpr("size(detections)", "licenses").first()
    assert tuple(actual) == (20_001, ["apache", "cc-by"])


def test_license_report_matches_brute_force(spark, data_dir):
    report = queries.license_findings(spark, data_dir)
    actual = collect_by_id(report, *report.columns[1:])
    labels_by_phrase = dict(
        zip(queries.BASE_PHRASES, ("gpl", "apache", "cc-by", "mit"))
    )
    for doc_id, text in read_texts_by_id(data_dir).items():
        words = normalized_words(text)
        labels_by_start = {
            start: label
            for phrase, label in labels_by_phrase.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        start_range = min(labels_by_start, default=None), max(
            labels_by_start, default=None
        )
        assert actual[doc_id][:5] == (
            len(words),
            len(labels_by_start),
            *start_range,
            ",".join(sorted({*labels_by_start.values()})),
        )
        assert set(labels_by_start.values()) <= set(actual[doc_id][5].split(","))
    assert any(row[1] for row in actual.values())
