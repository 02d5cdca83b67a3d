"""Pipeline that builds a training mix from raw documents.

The stages filter toxic content, deduplicate, remove benchmark contamination, pseudonymise PII, and
mix the sources by weight.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every stage
processes the full text, treats rows with null or duplicate IDs as separate documents, passes extra
columns through, and returns an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ticketloom.llm import (
    decontamination,
    labelled,
    mixing,
    near_duplicates,
    pseudonyms,
    toxicity,
)
from ticketloom.llm.corpus import run_stages
from ticketloom.llm.queries import SOURCE_WEIGHTS, pseudonym_key, read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier, excluding held-out labels, and drop the documents it flags.

    Documents with null or empty text are kept. Nothing is dropped unless the training data has
    texts from both classes.
    """
    labels = labelled.training_labels(read(spark, sf_dir, "labels"), "toxic")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Repeated rows count as duplicates, as do null and empty texts. Null IDs sort last.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Documents with null or empty text are kept.
    """
    return decontamination.decontaminate(docs, read(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars``. Null text remains null."""
    pseudonymised_df = docs.withColumn(
        "text", pseudonyms.pseudonymise_column(pseudonym_key(spark))["text"]
    )
    return _with_length(pseudonymised_df)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document occurrence, with its ``epoch`` and ``size``.

    ``n_chars`` is recomputed because a quota can truncate a text. Null is treated as its own source
    and texts with no words are excluded. Columns added by ``plan_mix`` overwrite input columns of
    the same name.
    """
    return _with_length(mixing.apply_mix_plan(mixing.plan_mix(docs, SOURCE_WEIGHTS)))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is kept in the shared directory until the next one."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_stages(read(spark, sf_dir, "documents"), stages)
