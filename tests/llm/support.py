"""Helpers for building small synthetic corpora and reading the sample tables."""

import os
import random

import duckdb
import pyarrow.parquet as pq

from ticketloom.llm.queries import SENTENCEPIECE_MODEL_FILE
from ticketloom.sources.tables import get_table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, texts, sources=None):
    """Build a documents DataFrame with sequential IDs from 0, in up to three partitions."""
    sources = sources or ["web"] * len(texts)
    rows = [(doc_id, text, "en", sources[doc_id]) for doc_id, text in enumerate(texts)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3).checkpoint()


def prose(rng, num_words, vocab_size=5000):
    """Generate a synthetic text of ``num_words`` random words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_overlapping_texts(rng, count, vocab_size=40):
    """Generate synthetic texts that share passages of varying lengths, plus edge cases."""
    passages = [prose(rng, rng.randrange(2, 40), vocab_size) for _ in range(12)]
    passages += ["é ü 語 " * 9, "ha " * 70, "x\0y " * 20]

    def sample_passage():
        if rng.random() < 0.5:
            return rng.choice(passages)
        return prose(rng, rng.randrange(9), vocab_size)

    texts = [
        rng.choice(" \n\t").join(sample_passage() for _ in range(rng.randrange(7)))
        for _ in range(count)
    ]
    return [*texts, None, "", " \n ", *texts[:5], "a" * 230, "ab" * 400]


def sentencepiece_model_path():
    """Return the path to the public SentencePiece model."""
    return os.path.join(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE)


def collect_by_id(df, *columns):
    """Collect columns into a dict keyed by ``doc_id``: scalars for one column, otherwise tuples."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def read_texts_by_id(data_dir):
    """Read the documents table as a mapping from ``doc_id`` to text."""
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def run_duckdb_query(query, data_dir):
    """Run a DuckDB query against the Parquet tables and return its rows."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(get_table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(query).fetchall()
