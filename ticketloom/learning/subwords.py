"""Subword feature extraction for the learned text encoder.

Input text contains missing accents, misspellings and invented words. In addition to each original
word, the features therefore include its unaccented form, that form's character 3-grams and 4-grams,
and unaccented word bigrams. An out-of-vocabulary word still shares most of these with a known word.
"""

import re
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import chain, pairwise

from ticketloom.encoders import tokenize_texts

# The bias token present in every text, and the prefixes for unaccented words and character n-grams.
ANY_TEXT, PLAIN, LETTERS = "", "~", "#"

_ACCENTS = "[\u0300-\u036f]"


def extract_subwords(texts: Sequence[str]) -> list[list[str]]:
    """Return the distinct subword features of each text."""

    @cache
    def extract_from_word(word: str) -> tuple[str, ...]:
        unaccented = re.sub(_ACCENTS, "", unicodedata.normalize("NFKD", word)).replace(
            "đ", "d"
        )
        padded = f"<{unaccented}>"
        ngrams = (padded[i : i + n] for n in (3, 4) for i in range(len(padded) - n + 1))
        return (
            PLAIN + unaccented,
            unicodedata.normalize("NFC", word),
            *(LETTERS + ngram for ngram in ngrams),
        )

    def extract_from_text(words: list[str]) -> list[str]:
        word_features = list(map(extract_from_word, words))
        bigrams = (first[0] + second[0] for first, second in pairwise(word_features))
        return list(dict.fromkeys(chain([ANY_TEXT], bigrams, *word_features)))

    return list(map(extract_from_text, tokenize_texts(texts)))
