"""Text encoders. There is no fallback between encoders, and every vector records its encoder.

CLI commands default to the pretrained model. Queries over stored tables default to the model-free
``hashed_words`` encoder so they can run anywhere.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticketloom.functions.text import WORD_CHARACTERS
from ticketloom.functions.vectors import DIMENSION

# A public multilingual sentence model (Chen et al. 2024, arXiv:2402.03216) and its dimension.
DEFAULT_MODEL = "BAAI/bge-m3"
DEFAULT_MODEL_DIMENSION = 1024

EncodeFn = Callable[[Sequence[str]], np.ndarray]

_RESERVED_TOKENS = 4


@dataclass(frozen=True)
class Encoder:
    """A lazily loaded encoder that maps texts to embedding vectors.

    Attributes:
        name: Stored with every vector, because vectors from different encoders are not comparable.
        dimension: The embedding dimension.
        load: Called once per Python worker. Returns a function that maps a batch of texts to a
            matrix with one row per text; the rows need not be normalized.
    """

    name: str
    dimension: int
    load: Callable[[], EncodeFn]


def sentence_transformer_encoder(
    model_name: str = DEFAULT_MODEL, dimension: int = DEFAULT_MODEL_DIMENSION
) -> Encoder:
    """Create a semantic encoder from a pretrained model name or path.

    Executors need ``sentence-transformers``, which uses a GPU if available. Texts longer than the
    model's context window are chunked at token boundaries, and the chunk embeddings are summed,
    weighted by token count.
    """

    def load() -> EncodeFn:
        try:
            from sentence_transformers import SentenceTransformer
        except ImportError as error:
            raise ImportError(
                f"{model_name} needs sentence-transformers on the executors"
            ) from error
        transformer = SentenceTransformer(model_name)
        max_tokens = transformer.max_seq_length - _RESERVED_TOKENS

        def chunk_text(
            text: str, offsets: Sequence[tuple[int, int]]
        ) -> list[tuple[str, int]]:
            bounds = [
                0,
                *(start for start, _ in offsets[max_tokens::max_tokens]),
                len(text),
            ]
            token_counts = np.clip(
                len(offsets) - max_tokens * np.arange(len(bounds) - 1), 1, max_tokens
            )
            return [
                (text[start:stop], count)
                for (start, stop), count in zip(pairwise(bounds), token_counts)
            ]

        def encode(texts: Sequence[str]) -> np.ndarray:
            tokenized = transformer.tokenizer(
                texts, add_special_tokens=False, return_offsets_mapping=True
            )
            chunks_per_text = list(map(chunk_text, texts, tokenized["offset_mapping"]))
            chunks, token_counts = zip(
                *(chunk for text_chunks in chunks_per_text for chunk in text_chunks)
            )
            vectors = transformer.encode(
                list(chunks), batch_size=len(texts), normalize_embeddings=True
            )
            return _sum_per_text(
                vectors * np.array(token_counts)[:, None], chunks_per_text
            )

        return encode

    return Encoder(model_name.rstrip("/").rpartition("/")[2].upper(), dimension, load)


def hashed_words(dimension: int = DIMENSION) -> Encoder:
    """Create a model-free encoder that sums one deterministic pseudo-random vector per word.

    Similarity reflects word overlap only; it does not capture meaning or match translations.
    """

    def load() -> EncodeFn:
        @lru_cache(maxsize=2**16)
        def hash_word(word: str) -> bytes:
            return hashlib.shake_128(word.encode()).digest(dimension)

        def encode(texts: Sequence[str]) -> np.ndarray:
            words_per_text = [
                words or [text] for text, words in zip(texts, tokenize_texts(texts))
            ]
            digests = b"".join(
                hash_word(word) for words in words_per_text for word in words
            )
            vectors = np.frombuffer(digests, np.uint8).reshape(-1, dimension) - 127.5
            return _sum_per_text(vectors, words_per_text)

        return encode

    return Encoder(f"HASHED-WORDS-{dimension}", dimension, load)


def tokenize_texts(texts: Sequence[str]) -> list[list[str]]:
    """Split each text into words using the same rules as ``functions.text.words``."""
    lowercased = pa.array([text.lower() for text in texts], pa.string())
    words_per_text = pc.split_pattern_regex(
        lowercased, f"[^{WORD_CHARACTERS}]+"
    ).to_pylist()
    return [[word for word in words if word] for words in words_per_text]


def _sum_per_text(
    vectors: np.ndarray, chunks_per_text: Sequence[Sequence[str]]
) -> np.ndarray:
    return np.add.reduceat(vectors, np.cumsum([0, *map(len, chunks_per_text[:-1])]))
