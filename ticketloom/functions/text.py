"""Cleaning and normalization of user-entered text in tickets and allowlists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    upper,
)

# Unicode whitespace and the four ASCII separators. Spark's trim and Java's \s match only a subset.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters as a regex character class.
SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
BYTE_ORDER_MARK = "\ufeff"

# Placeholder used to group tickets that have no program.
MISSING_PROGRAM = "<Missing Program>"

# Unicode categories treated as word characters: letters, marks and numbers.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

_NESTED_BRACKET = r"\[[^\[\]]*+\["
_UP_TO_UNBRACKETED_SLASH = r"\A(?:[^\[/]++|\[[^\]]*+\]?)*+"
_RUN_OR_DELIMITER = r"[^\[\]/]++|[\[\]/]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def non_blank(text: Column | str) -> Column:
    """Return the stripped text, or null if it is blank."""
    return nullif(strip(text), lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return null_to_empty(strip(text)) == ""


def drop_byte_order_mark(text: Column | str) -> Column:
    """Remove one leading byte-order mark."""
    return regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")


def normal_vin(text: Column | str) -> Column:
    """Normalize a VIN for comparison by stripping and uppercasing it."""
    return upper(strip(text))


def known_vin(text: Column | str) -> Column:
    """Return the normalized VIN, or null if blank so that vehicle counts exclude it."""
    return upper(non_blank(text))


def normal_code(text: Column | str) -> Column:
    """Normalize an FRS or TPV code for comparison: ``" frs 01. 02. "`` becomes ``"01.02"``.

    This is not idempotent, because only one ``FRS`` prefix is removed.
    """
    return btrim(regexp_replace(upper(strip(text)), rf"\AFRS|{SPACE}", ""), lit("."))


def clean_program(text: Column | str) -> Column:
    """Return the stripped program name, preserving case, or ``MISSING_PROGRAM`` if blank."""
    return coalesce(non_blank(text), lit(MISSING_PROGRAM))


def local_summary(column: str) -> Column:
    """Extract and strip the local part of a bilingual ``local text / English text`` summary.

    A slash inside square brackets, as in ``[A/C]``, is not a delimiter. Brackets can nest, an
    unmatched ``]`` has no effect, and an unclosed ``[`` extends to the end of the text.
    """
    # A regex cannot track nesting depth, so use aggregate() for the rare nested brackets.
    nested_length = f"""
        aggregate(
            regexp_extract_all(`{column}`, r'{_RUN_OR_DELIMITER}', 0),
            struct(0 AS depth, 0 AS length, false AS cut),
            (seen, token) -> if(
                seen.cut OR (token = '/' AND seen.depth = 0),
                struct(0 AS depth, seen.length AS length, true AS cut),
                struct(
                    greatest(seen.depth + int(token = '[') - int(token = ']'), 0) AS depth,
                    seen.length + length(token) AS length,
                    false AS cut))).length"""
    local_text = f"""
        CASE WHEN NOT contains(`{column}`, '/') THEN `{column}`
             WHEN `{column}` RLIKE r'{_NESTED_BRACKET}' THEN left(`{column}`, {nested_length})
             ELSE regexp_extract(`{column}`, r'{_UP_TO_UNBRACKETED_SLASH}', 0) END"""
    return strip(expr(local_text))


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase the text, collapsing whitespace to single spaces."""
    return regexp_replace(lower(strip(text)), f"{SPACE}+", " ")


def words(text: Column | str) -> Column:
    """Tokenize the lowercased text into runs of letters, marks and numbers, preserving order."""
    return regexp_extract_all(
        lower(null_to_empty(text)), lit(f"[{WORD_CHARACTERS}]+"), 0
    )
