"""Rules for detecting licences and rights reservations.

``license_rules.txt`` groups the rules by kind. Each has a label, a keyword and a pattern.

A pattern is a regular expression over lower-case words joined by single spaces, so "CC BY-NC 4.0"
is normalised to ``cc by nc 4 0``. It must start with a literal word and span at most
``MAX_MATCH_WORDS`` words. The keyword is a word that every match contains. Kinds range in priority
from mention (lowest) to denial (highest). A denial has the label ``-`` and is used only to suppress
overlapping matches.
"""

import re
from pathlib import Path
from typing import NamedTuple

MAX_MATCH_WORDS = 24
NO_LABEL = "-"
# Rule kinds in ascending priority, with the confidence that a match states the document's terms.
CONFIDENCE = {
    "mention": 0.4,
    "name": 0.7,
    "notice": 0.9,
    "wording": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}

_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<lic>": "licen[cs]e",
    "<fsf>": "as published by the free software foundation",
    "<terms>": "(?:the terms (?:and conditions )?of )?(?:the |a |an )?",
    "<spdx>": "spdx license identifier",
    "<cc>": "creative commons attribution",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
}


class LicenseRule(NamedTuple):
    """A detection rule. If two rules of the same kind match the same span, the earlier one wins."""

    kind: str
    label: str
    keyword: str
    pattern: str


def _parse_rules(rules_text: str) -> tuple[LicenseRule, ...]:
    expanded = re.sub("<[a-z]+>", lambda match: _PATTERN_MACROS[match[0]], rules_text)
    sections = (section.strip().splitlines() for section in expanded.split("\n\n"))
    return tuple(
        LicenseRule(heading.strip("[]"), *line.split(maxsplit=2))
        for heading, *lines in sections
        for line in lines
    )


RULES = _parse_rules(Path(__file__).with_suffix(".txt").read_text(encoding="utf-8"))
