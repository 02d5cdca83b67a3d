"""Replace personal identifiers with keyed, format-preserving pseudonyms in one SQL expression.

Each identifier is encoded as an array of mixed-radix digits and permuted by a Feistel network:
each round adds a keyed hash of one half to the digits of the other. The result is written back in
the original layout with recomputed check digits. Valid values therefore get valid pseudonyms, the
mapping is deterministic across documents and collision-free, and no lookup table is stored.

This is pseudonymisation, not certified encryption. Formats with a small domain, such as dates,
offer little protection against an attacker who knows many (value, pseudonym) pairs.
"""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ticketloom.errors import InvalidInput, require_columns
from ticketloom.llm.corpus import sql_let, with_struct_fields

_FEISTEL_ROUNDS = 10
# Builds SQL that permutes ``digits`` within ``radices``, with a different permutation per ``tweak``.
PermuteFn = Callable[..., str]

# Character ranges as (first, last) pairs: ASCII, accented Latin, Vietnamese, Greek and Cyrillic.
# Each character is permuted within its own range.
_ALPHABETS = "09 AZ az ÀÖ ØÞ ßö øÿ Āſ ƀɏ Ḁẟ Ạỹ ΑΡ ΣΫ άώ ЀЯ аџ".split()
_LETTERS = "".join(f"{first}-{last}" for first, last in _ALPHABETS)
# Country codes in the IBAN registry (ISO 13616), keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_MONTHS = "January February March April May June July August September October November December"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR = r"(?:19|20)\d\d"
_MONTH = f"(?:{_MONTHS.replace(' ', '|')})"
_CARD = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
# Over 96% of cycle-walking steps yield a valid date, so this limit is never exhausted in practice.
_CYCLE_WALK_STEPS = 32


def pseudonymise(docs: DataFrame, key: str, *, restore: bool = False) -> DataFrame:
    """Pseudonymise the identifiers in each document's full text, row by row with no shuffle.

    Covers payment cards that pass the Luhn check, IBANs with a valid checksum, US social security
    numbers, phone numbers, IPv4 addresses, valid dates from 1900 to 2099, and the local part of
    e-mail addresses. Cards keep their first digit, IBANs and phone numbers keep their country code,
    and dates keep their field widths and whether the day could be read as a month. Values that fail
    validation are left unchanged, as is all other text. Null text stays null with a count of 0.
    Rows with null or duplicate ids each get a result, empty input gives empty output, and output
    columns overwrite existing columns of the same name.

    Args:
        key: Secret key. Its hash appears in the query plan, so protect event logs like the key.
        restore: Map pseudonyms back to the original values. This can fail for a card that directly
            follows another four-digit group, if that group and the pseudonym form a valid card.

    Returns:
        The documents with updated ``text`` and ``n_pseudonyms``, the number of replacements.
    """
    require_columns(docs, "documents", "text")
    return with_struct_fields(docs, pseudonymise_column(key, restore=restore))


def pseudonymise_column(key: str, *, restore: bool = False) -> Column:
    """Return both outputs of ``pseudonymise`` for the ``text`` column as a struct."""
    if not key:
        raise InvalidInput("pseudonyms need a key")
    permute = partial(_feistel, hashlib.sha256(key.encode()).hexdigest(), restore)
    cases = (
        f"WHEN value RLIKE r'^(?:{pattern})$' THEN {build_sql(permute)}"
        for pattern, build_sql in _FORMATS
    )
    # Only e-mail addresses can start with a lowercase letter, so most words skip the other patterns.
    numeric_pattern = "|".join(pattern for pattern, _ in _FORMATS[1:])
    identifier_pattern = rf"{_EMAIL}|(?=[\d(+A-Z])(?:{numeric_pattern})"
    bounded_pattern = (
        rf"r'(?<![0-9A-Za-z])(?:{identifier_pattern})(?![0-9A-SU-Za-wyz]|[Tx](?!\d))'"
    )
    segments = f"zip_with(split(text, {bounded_pattern}), replaced.text, (gap, new) -> concat_ws('', gap, new))"
    result = sql_let(
        f"""named_struct(
            'text', if(size(found) = 0, text, array_join({segments}, '')),
            'n_pseudonyms', aggregate(replaced.n, 0L, (total, n) -> total + n))""",
        found=f"if(text RLIKE '[0-9@]', regexp_extract_all(text, {bounded_pattern}, 0), array())",
        replaced=f"transform(found, value -> CASE {' '.join(cases)} END)",
    )
    return expr(result)


def _feistel(
    secret: str, backwards: bool, tweak: str, digits: str, radices: str
) -> str:
    """Build SQL for a Feistel network whose halves are the even- and odd-indexed digits."""
    rounds, sign = (
        (f"{_FEISTEL_ROUNDS - 1}, 0", "-")
        if backwards
        else (f"0, {_FEISTEL_ROUNDS - 1}", "+")
    )
    other_half = "string(filter(state, (digit, i) -> i % 2 != turn % 2))"
    round_sql = sql_let(
        f"""transform(state, (digit, i) -> if(i % 2 != turn % 2, digit,
            pmod(digit {sign} pmod(xxhash64(noise, i), radices[i]), radices[i])))""",
        noise=f"sha2(concat_ws(':', context, turn, {other_half}), 256)",
    )
    return sql_let(
        f"aggregate(sequence({rounds}), plain, (state, turn) -> {round_sql})",
        plain=f"cast({digits} AS array<long>)",
        radices=radices,
        context=f"sha2(concat_ws(':', '{secret}', {tweak}, string(radices)), 256)",
    )


def _permute_characters(permute: PermuteFn, tweak: str, text: str) -> str:
    """Permute a non-empty alphanumeric string, keeping each character within its alphabet."""
    alphabets = ", ".join(
        f"array({ord(first)}, {ord(last)})" for first, last in _ALPHABETS
    )
    permuted = permute(
        tweak,
        digits="zip_with(codes, ends, (code, own) -> code - own[0])",
        radices="transform(ends, own -> own[1] - own[0] + 1)",
    )
    decoded_char = "decode(unhex(lpad(hex(own[0] + digit), 4, '0')), 'UTF-16BE')"
    return sql_let(
        f"array_join(zip_with({permuted}, ends, (digit, own) -> {decoded_char}), '')",
        codes=f"transform(split({text}, ''), letter -> ascii(letter))",
        ends=f"""transform(codes,
            code -> filter(array({alphabets}), own -> own[0] <= code AND code <= own[1])[0])""",
    )


def _strip_separators(text: str) -> str:
    return f"regexp_replace({text}, '[^{_LETTERS}]', '')"


def _apply_layout(layout: str, text: str) -> str:
    """Replace the letters and digits in ``layout`` with the characters of ``text``."""
    return f"""array_join(zip_with(split({layout}, '[{_LETTERS}]'), split({text}, ''),
        (gap, letter) -> concat_ws('', gap, letter)), '')"""


def _single_value_format(
    build_sql: Callable[[PermuteFn], str],
) -> Callable[[PermuteFn], str]:
    """Wrap ``build_sql`` so its nullable pseudonym for ``value`` becomes a ``(text, n)`` struct."""
    result = "named_struct('text', coalesce(pseudonym, value), 'n', int(pseudonym IS NOT NULL))"
    return lambda permute: sql_let(result, pseudonym=build_sql(permute))


def _pseudonymize_digit_groups(permute: PermuteFn) -> str:
    """Pseudonymise a run of digit groups: an optional leading IBAN, then cards at any group.

    Trying each group ensures that an invalid candidate cannot hide an overlapping valid number.
    """

    def try_replace(build_sql: Callable[[PermuteFn], str], pattern: str) -> str:
        updated_state = """named_struct(
            'text', overlay(done.text, new, at), 'n', done.n + 1, 'free', at + length(new))"""
        return sql_let(
            f"if(new IS NULL, done, {updated_state})",
            value=rf"regexp_extract(substr(done.text, at, 70), r'^(?:{pattern})(?!\d)', 0)",
            new=f"if(value = '', NULL, {build_sql(permute)})",
        )

    is_group_start = "at >= done.free AND (at = 1 OR substr(value, at - 1, 1) = ' ')"
    return f"""aggregate(
        sequence(1, length(value)),
        named_struct('text', value, 'n', 0, 'free', 1),
        (done, at) -> CASE WHEN NOT ({is_group_start}) THEN done
                           WHEN at = 1 AND value >= 'A' THEN {try_replace(_pseudonymize_iban, _IBAN)}
                           ELSE {try_replace(_pseudonymize_card, _CARD)} END,
        done -> named_struct('text', done.text, 'n', done.n))"""


def _pseudonymize_email(permute: PermuteFn) -> str:
    local_part = _permute_characters(
        permute, "'email' || lower(domain)", _strip_separators("mailbox")
    )
    return sql_let(
        f"{_apply_layout('mailbox', local_part)} || '@' || domain",
        mailbox="substring_index(value, '@', 1)",
        domain="substring_index(value, '@', -1)",
    )


def _pseudonymize_card(permute: PermuteFn) -> str:
    def compute_check_digit(number: str) -> str:
        weighted = f"""transform(split(reverse({number}), ''),
            (digit, i) -> if(i % 2 = 1, int(digit), 2 * int(digit) - if(int(digit) > 4, 9, 0)))"""
        return f"string(pmod(-aggregate({weighted}, 0, (total, term) -> total + term), 10))"

    pseudonym = sql_let(
        _apply_layout("value", f"fresh || {compute_check_digit('fresh')}"),
        fresh="left(body, 1) || "
        + _permute_characters(permute, "'card'", "substr(body, 2)"),
    )
    return sql_let(
        f"if({compute_check_digit('body')} = right(value, 1), {pseudonym}, NULL)",
        body=_strip_separators("left(value, length(value) - 1)"),
    )


def _pseudonymize_iban(permute: PermuteFn) -> str:
    def compute_check_digits(account: str) -> str:
        chars = f"split({account} || left(value, 2) || '00', '')"
        remainder = f"""aggregate({chars}, 0, (rest, letter) ->
            (if(letter < 'A', 10, 100) * rest + int(conv(letter, 36, 10))) % 97)"""
        return f"lpad(string(98 - {remainder}), 2, '0')"

    pseudonym = sql_let(
        _apply_layout(
            "value", f"left(value, 2) || {compute_check_digits('fresh')} || fresh"
        ),
        fresh=_permute_characters(permute, "'iban' || left(value, 2)", "account"),
    )
    return sql_let(
        f"if({compute_check_digits('account')} = substr(value, 3, 2), {pseudonym}, NULL)",
        account=_strip_separators("substr(value, 5)"),
    )


def _pseudonymize_ssn(permute: PermuteFn) -> str:
    """Pseudonymise an SSN, keeping the area in 1-899 (excluding 666) and every part non-zero."""
    digits = "array(parts[0] - if(parts[0] > 666, 2, 1), parts[1] - 1, parts[2] - 1)"
    return sql_let(
        """format_string('%03d-%02d-%04d',
            fresh[0] + if(fresh[0] >= 665, 2, 1), fresh[1] + 1, fresh[2] + 1)""",
        parts="cast(split(value, '-') AS array<int>)",
        fresh=permute("'ssn'", digits, "array(898, 99, 9999)"),
    )


def _pseudonymize_phone(permute: PermuteFn) -> str:
    return sql_let(
        "country || "
        + _apply_layout(
            "line", _permute_characters(permute, "'phone'", _strip_separators("line"))
        ),
        country=r"regexp_extract(value, r'^\+(?:[17]|\d\d)', 0)",
        line="substr(value, length(country) + 1)",
    )


def _pseudonymize_ipv4(permute: PermuteFn) -> str:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    permuted = permute(
        "'ipv4'",
        digits="zip_with(parts, lowest, (part, low) -> int(part) - low)",
        radices="transform(parts, part -> element_at(array(10, 90, 156), length(part)))",
    )
    return sql_let(
        f"array_join(zip_with({permuted}, lowest, (digit, low) -> string(digit + low)), '.')",
        parts="split(value, '[.]')",
        lowest="transform(parts, part -> element_at(array(0, 10, 100), length(part)))",
    )


def _pseudonymize_date(permute: PermuteFn) -> str:
    """Permute year, month and day repeatedly until they form a valid date (cycle walking).

    Month and day each stay within their range: 1-9, 10-12, or 13 and above. The pseudonym therefore
    fits every layout of the original, and slash-separated dates keep their inferred field order.
    """

    def is_valid_date(digits: str) -> str:
        month_start = (
            f"make_date(int({digits}[0] + lowest[0]), int({digits}[1] + lowest[1]), 1)"
        )
        return f"{digits}[2] + lowest[2] <= day(last_day({month_start}))"

    month_names = f"split('{_MONTHS}', ' ')"
    cycle_walk = f"""aggregate(sequence(1, {_CYCLE_WALK_STEPS}), cast(start AS array<long>), (walked, step) ->
        if(step > 1 AND {is_valid_date("walked")}, walked, {permute("'date'", "walked", "spans")}))"""
    pseudonym = sql_let(
        r"""array_join(zip_with(split(value, r'\w+'), fields,
            (gap, field) -> concat_ws('', gap, field)), '')""",
        fresh=f"zip_with({cycle_walk}, lowest, (digit, low) -> int(digit + low))",
        fields=f"""zip_with(parts, roles, (part, role) -> if(part < 'A',
            lpad(string(fresh[role]), length(part), '0'), element_at({month_names}, fresh[role])))""",
    )
    return sql_let(
        f"if(ymd[1] < 1 OR ymd[1] > 12 OR ymd[2] < 1 OR NOT {is_valid_date('start')}, NULL, {pseudonym})",
        parts=r"split(value, r'\W+')",
        numbers=f"transform(parts, p -> if(p < 'A', int(p), int(array_position({month_names}, p))))",
        roles=r"""CASE WHEN numbers[0] > 999 THEN array(0, 1, 2)
                       WHEN numbers[0] > 12 OR value RLIKE r'^\d+[. ]' THEN array(2, 1, 0)
                       ELSE array(1, 2, 0) END""",
        ymd="transform(array(0, 1, 2), role -> numbers[int(array_position(roles, role)) - 1])",
        lowest="transform(ymd, n -> if(n > 999, 1900, if(n > 12, 13, if(n > 9, 10, 1))))",
        spans="transform(ymd, n -> if(n > 999, 200, if(n > 12, 19, if(n > 9, 3, 9))))",
        start="zip_with(ymd, lowest, (n, low) -> n - low)",
    )


def _with_digit_boundaries(pattern: str, separators: str) -> str:
    """Wrap ``pattern`` to reject matches joined to other digits by any of ``separators``."""
    return rf"(?<!\d[{separators}])(?:{pattern})(?![{separators}]\d)"


_DOMAIN = r"[0-9A-Za-z-]{1,63}+(?:\.[0-9A-Za-z-]{1,63}+){1,8}"
_EMAIL = rf"(?<![{_LETTERS}])[{_LETTERS}][{_LETTERS}\p{{M}}_.%+-]{{0,63}}+@{_DOMAIN}"
_FIRST_GROUPS = rf"(?=[A-Z]{{2}}\d)(?:{_IBAN})|{_CARD}|\d{{4}}(?: \d{{4}}){{4}}"
_MORE_GROUPS = r"(?: \d{4}(?![\w@]|[./-]\d| \d{6}))*"
# An international number ends with the group containing its eleventh digit, if it has that many.
_PHONE = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:(?:[ .()-]{0,2}\d){10,14}?|(?:[ .()-]{0,2}\d){7,9})"
)
_DATE = "|".join(
    [
        _with_digit_boundaries(rf"{_YEAR}-\d\d-\d\d", "-"),
        rf"{_YEAR}/\d\d?/\d\d?",
        rf"\d\d?/\d\d?/{_YEAR}",
        rf"\d\d?\.\d\d?\.{_YEAR}",
        rf"{_MONTH} \d\d?, {_YEAR}",
        rf"\d\d? {_MONTH} {_YEAR}",
    ]
)

# (pattern, SQL builder) pairs. The SQL maps ``value`` to its new ``text`` and pseudonym count ``n``.
_FORMATS = (
    (_EMAIL, _single_value_format(_pseudonymize_email)),
    (
        _with_digit_boundaries(f"(?:{_FIRST_GROUPS}){_MORE_GROUPS}", ".-"),
        _pseudonymize_digit_groups,
    ),
    (
        _with_digit_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ".-"),
        _single_value_format(_pseudonymize_ssn),
    ),
    (_with_digit_boundaries(_PHONE, ".-"), _single_value_format(_pseudonymize_phone)),
    (
        _with_digit_boundaries(rf"(?:{_OCTET}\.){{3}}{_OCTET}", "."),
        _single_value_format(_pseudonymize_ipv4),
    ),
    (_with_digit_boundaries(_DATE, "."), _single_value_format(_pseudonymize_date)),
)
