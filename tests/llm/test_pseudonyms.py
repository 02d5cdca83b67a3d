"""Tests for format-preserving pseudonymisation. All identifiers and keys are synthetic."""

import ipaddress
import random
import re
from contextlib import suppress
from datetime import date, timedelta

import pytest

from tests.llm import brute_force
from tests.llm.support import collect_by_id, documents, read_texts_by_id
from ticketloom.errors import InvalidInput
from ticketloom.llm import queries
from ticketloom.llm.pseudonyms import pseudonymise
from ticketloom.runtime import settings


def replaced(spark, texts, key="key", **options):
    texts_by_id = collect_by_id(
        pseudonymise(documents(spark, texts), key, **options), "text"
    )
    return [texts_by_id[doc_id] for doc_id in range(len(texts))]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def passes_luhn(text):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(text):
    iban = text.replace(" ", "")
    return int(
        "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    ) % 97 == 1 and ("02" <= iban[2:4] <= "98")


def is_social_security_number(text):
    return bool(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", text))


def make_parse_validator(parse):
    def is_valid(text):
        try:
            return bool(parse(text))
        except ValueError:
            return False

    return is_valid


FORMATS = {
    "4### #### #### ####": passes_luhn,
    "37#############": passes_luhn,
    "DE## #### #### #### #### ##": passes_mod_97,
    "GB##TEST##############": passes_mod_97,
    "###-##-####": is_social_security_number,
    "+1 (###) 555-####": lambda text: text.startswith("+1 ("),
    "+49 ## ########": lambda text: text.startswith("+49 "),
    "###.##.#.1##": make_parse_validator(ipaddress.IPv4Address),
    "19##-0#-##": make_parse_validator(date.fromisoformat),
    "Jo.x####@mail.example.com": lambda text: text.endswith("@mail.example.com"),
}


def test_pseudonyms_are_valid_unique_and_reversible(spark):
    rng, validators = random.Random(1), {}
    for template, is_valid in FORMATS.items():
        candidates = (
            re.sub("#", lambda _: rng.choice("0123456789"), template)
            for _ in range(10_000)
        )
        validators |= dict.fromkeys(
            [value for value in candidates if is_valid(value)][:80], is_valid
        )
    values = list(validators)
    pseudonyms = replaced(spark, values)
    assert len(set(pseudonyms)) == len(values) > 750
    for value, pseudonym in zip(values, pseudonyms):
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and validators[value](pseudonym)
        )
    assert replaced(spark, pseudonyms, restore=True) == values
    assert not any(
        a == b for a, b in zip(pseudonyms, replaced(spark, values, "another key"))
    )


def test_pseudonymisation_is_bijective_on_small_domain(spark):
    addresses = [".".join(f"{number:04d}") for number in range(10_000)]
    (text,) = replaced(spark, [" ".join(addresses)])
    assert sorted(text.split()) == addresses
    assert sum(a == b for a, b in zip(text.split(), addresses)) < 8


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "Card 4111111111111111.",
        "(4111-1111-1111-1111)",
        "+1 (212) 555-0100",
        "212.555.0100",
    ]
    digits = ["".join(re.findall("[0-9]", text)) for text in replaced(spark, texts)]
    assert digits[0] == digits[1] != "4111111111111111" and digits[2] == "1" + digits[3]

    def format_date_variants(day):
        return (
            f"{day}T10:00 {day:%d.%m.%Y} {day:%m/%d/%Y} {day:%B} {day.day}, {day.year}"
        )

    days = [date(1900, 1, 1) + timedelta(offset) for offset in (0, 43_888, 73_048)]
    for day, text in zip(days, replaced(spark, list(map(format_date_variants, days)))):
        assert (
            text
            == format_date_variants(date.fromisoformat(text[:10]))
            != format_date_variants(day)
        )


def test_pseudonymisation_is_bijective_on_slash_separated_dates(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(73_049)]
    dates = sorted(
        {format(day, fmt) for day in days for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
    )
    texts = [" ".join(dates[start::24]) for start in range(24)]
    pseudonyms = replaced(spark, texts)
    assert sorted(" ".join(pseudonyms).split()) == dates
    assert replaced(spark, pseudonyms, restore=True) == texts


def test_pseudonym_is_independent_of_surrounding_text(spark):
    iban = "BE68 5390 0754 7034"
    card = "4111 1111 1111 1111"
    cases = [
        ("{} 2021, {} BANK, {} {}", iban, iban, iban, card),
        ("AB12 {}, BE12 {}, 2022 {}, 1999 {} {}", *[card] * 5),
        ("{}-{}, {}-{}", "10.0.0.1", "10.0.0.9", "5/3/2021", "18/11/2021"),
        ("{}x12, {} 12", "212-555-0100", "+44 20 7946 0958"),
        (
            "{} AND <{}>",
            "SC18 SSCB 1101 0000 0000 0000 1497 USD",
            "josé.garcia@example.com",
        ),
    ]
    values = sorted({value for case in cases for value in case[1:]})
    pseudonyms = dict(zip(values, replaced(spark, values)))
    assert all(new != old and len(new) == len(old) for old, new in pseudonyms.items())
    assert not re.search("jos|garcia", pseudonyms["josé.garcia@example.com"])
    result = pseudonymise(
        documents(spark, [str.format(*case) for case in cases]), "key"
    )
    assert collect_by_id(result, "text", "n_pseudonyms") == {
        doc_id: (text.format(*map(pseudonyms.get, args)), len(args))
        for doc_id, (text, *args) in enumerate(cases)
    }


def test_pseudonyms_match_reference_feistel_network(spark):
    def encrypt_date(day):
        lower_bounds = [
            1900,
            *(1 if n < 10 else 10 if n < 13 else 13 for n in (day.month, day.day)),
        ]
        digits = [
            n - low for n, low in zip((day.year, day.month, day.day), lower_bounds)
        ]
        radices = [{1900: 200, 1: 9, 10: 3, 13: 19}[low] for low in lower_bounds]
        while True:
            digits = brute_force.feistel("key", "date", digits, radices)
            with suppress(ValueError):
                return date(*(digit + low for digit, low in zip(digits, lower_bounds)))

    rng = random.Random(2)
    template = "{}{}{}-{}{}{}-{}{}{}{}"
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 199)]
    phones = [rng.choices(range(10), k=10) for _ in range(50)]
    encrypted_phones = [
        brute_force.feistel("key", "phone", digits, [10] * 10) for digits in phones
    ]
    actual = replaced(
        spark, [*map(str, days), *(template.format(*digits) for digits in phones)]
    )
    assert actual == [str(encrypt_date(day)) for day in days] + [
        template.format(*d) for d in encrypted_phones
    ]


def test_invalid_identifiers_are_unchanged_and_empty_key_is_rejected(spark):
    texts = [
        "4111111111111112 2021-02-29 256.1.1.1 1.2.3.4.5 000-12-3456 DE00370400440532013000",
        "Version 2.0, 1,000 euros, x4111111111111111 and a@b é 語\n",
        "7" * 100_000 + " " + "a" * 100_000 + "@",
        "",
        None,
    ]
    actual = collect_by_id(
        pseudonymise(documents(spark, texts), "key"), "text", "n_pseudonyms"
    )
    assert actual == {doc_id: (text, 0) for doc_id, text in enumerate(texts)}
    with pytest.raises(InvalidInput):
        pseudonymise(documents(spark, texts), "")


def test_report_pseudonymises_all_identifiers_with_session_key(spark, data_dir):
    with settings(spark, {queries.PSEUDONYM_KEY_SETTING: "key"}):
        report = queries.pseudonymised_texts(spark, data_dir).checkpoint()
    texts = read_texts_by_id(data_dir)
    actual = collect_by_id(report, "text", "n_pseudonyms")
    pii_pattern = re.compile(
        r"\b\d{16}\b|\S+@\S+|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    )
    for doc_id, (text, count) in actual.items():
        values = pii_pattern.findall(texts[doc_id])
        invalid_cards = [
            v
            for v in values
            if v.isdigit() and not (v[0] in "23456" and passes_luhn(v))
        ]
        assert [value for value in values if value in text] == invalid_cards
        assert count == len(values) - len(invalid_cards)
        assert pii_pattern.split(text) == pii_pattern.split(texts[doc_id])
    assert any(count for _, count in actual.values())
    assert collect_by_id(pseudonymise(report, "key", restore=True), "text") == texts
