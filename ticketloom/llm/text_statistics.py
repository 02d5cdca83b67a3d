"""Text statistics for quality filtering. Words are split on ASCII whitespace and not normalized."""

import string

import numpy as np
import pyarrow as pa

from ticketloom.llm import symbols as sym

STATISTIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "dup_line_words",
)
SCHEMA = ", ".join(f"{name} long" for name in STATISTIC_NAMES)

_SYMBOLS = "#*$%&|<>"
_CHAR_CLASSES = {
    "n_symbols": _SYMBOLS.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_marks": "".join(set(string.punctuation) - set(_SYMBOLS)).encode(),
    "continuations": bytes(range(0x80, 0xC0)),
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES.values())
            if byte in members
        ),
        255,
    )
    for byte in range(256)
)


def count(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text. All counts are 0 for a null or empty text.

    Returns:
        n_words, n_short_words (at most three bytes) and n_distinct_words.
        word_chars: Number of code points in words.
        n_symbols, n_upper, n_digits, n_marks: Character counts for ``#*$%&|<>``, A-Z, 0-9 and other
            ASCII punctuation, respectively.
        n_repeat_words: Words in a trigram that repeats in the text, including its first occurrence.
        n_lines: Lines containing at least one word, split on line feeds.
        n_dup_lines, dup_line_words: Such lines that duplicate an earlier one, and their word count.
    """
    words = sym.Words(texts)
    text_ids = words.owners()
    word_lengths = words.stops - words.starts
    char_classes = np.frombuffer(
        words.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    counts = {
        name: sym.sums(char_classes == class_id, words.text_bounds)
        for class_id, name in enumerate(_CHAR_CLASSES)
    }
    first_indices = sym.factorize(sym.salt_hashes(words.grams(1), text_ids))[1]
    counts |= {
        "n_words": words.counts(),
        "word_chars": sym.sums(word_lengths, words.bounds) - counts["continuations"],
        "n_short_words": sym.sums(word_lengths <= 3, words.bounds),
        "n_distinct_words": np.bincount(text_ids[first_indices], minlength=len(texts)),
        "n_repeat_words": sym.sums(
            _repeated_ngram_mask(words, text_ids, 3), words.bounds
        ),
        **_line_counts(words),
    }
    return {name: counts[name] for name in STATISTIC_NAMES}


def _repeated_ngram_mask(
    words: sym.Words, text_ids: np.ndarray, length: int
) -> np.ndarray:
    starts = np.flatnonzero(sym.within_text_mask(words.bounds, length))
    codes = sym.factorize(
        sym.salt_hashes(words.grams(length)[starts], text_ids[starts])
    )[0]
    is_repeat = np.zeros(len(text_ids), bool)
    is_repeat[starts[np.bincount(codes)[codes] > 1, None] + np.arange(length)] = True
    return is_repeat


def _line_counts(words: sym.Words) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate((words.text_bounds[:-1], newlines + 1)))
    stops = np.sort(np.concatenate((words.text_bounds[1:], newlines)))
    word_counts = np.searchsorted(words.starts, stops) - np.searchsorted(
        words.starts, starts
    )
    starts = starts[word_counts > 0]
    stops = stops[word_counts > 0]
    word_counts = word_counts[word_counts > 0]
    bounds = np.searchsorted(starts, words.text_bounds)
    text_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[
        sym.factorize(
            sym.salt_hashes(sym.hash_ranges(words.data, starts, stops), text_ids)
        )[1]
    ] = False
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": sym.sums(is_duplicate, bounds),
        "dup_line_words": sym.sums(word_counts * is_duplicate, bounds),
    }
