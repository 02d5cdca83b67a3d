"""Queries that run the operators on the tables in a data directory and report per document.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` holds 0/1
``quality`` and ``toxic`` labels for some of them. ``benchmark`` has ``item_id`` and ``text``, and
``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Where an operator modifies the text, its
report includes a digest of the result.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ticketloom.llm import (
    decontamination,
    labelled,
    licenses,
    mixing,
    near_duplicates,
    outliers,
    pseudonyms,
    quality_ranking,
    resampling,
    sentence_pieces,
    suffix_arrays,
    suffix_trees,
    toxicity,
)
from ticketloom.llm.hard_negatives import mine_hard_negatives
from ticketloom.llm.license_rules import RULES
from ticketloom.sources.tables import get_table_path

log = logging.getLogger(__name__)

PSEUDONYM_KEY_SETTING = "spark.ticketloom.pseudonym.secret"
SOURCE_WEIGHTS = (1, 2, 3)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Ids divisible by this value are used as anchors for hard negative mining.
ANCHOR_STEP = 100
# The licence report counts every occurrence of these names, even when another rule overrides it.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")

_INSECURE_DEFAULT_KEY = "ticketloom"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def pseudonym_key(spark: SparkSession) -> str:
    """Return the secret in ``PSEUDONYM_KEY_SETTING``, or warn and use an insecure test key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning("%s is unset: anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING)
    return _INSECURE_DEFAULT_KEY


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on labelled documents that are not ``held_out``."""
    docs = read(spark, data_dir, "documents")
    labels = labelled.training_labels(read(spark, data_dir, "labels"), "quality")
    ranker = quality_ranking.fit_ranker(docs, quality_ranking.pairs_from_labels(labels))
    return quality_ranking.with_quality(docs, ranker, labels=labels).select(
        "doc_id",
        labelled.held_out().alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
        "strength",
        "drop_share",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on labelled documents that are not ``held_out``."""
    docs = read(spark, data_dir, "documents")
    labels = labelled.training_labels(read(spark, data_dir, "labels"), "toxic")
    return toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id",
        labelled.held_out().alias("held_out"),
        col("toxicity").alias("score"),
        col("toxic").cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates, and flag the document retained from each group."""
    grouped = near_duplicates.with_duplicate_groups(read(spark, data_dir, "documents"))
    return grouped.select("doc_id", "group_id", "kept")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document mentions four common licences, and all detected licence terms."""
    base_rule_ids = [
        rule_id for rule_id, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    scanned = licenses.with_licenses(read(spark, data_dir, "documents"))
    base_detections = F.filter(
        "detections", lambda detection: detection.rule.isin(base_rule_ids)
    )
    return scanned.withColumn("base", base_detections).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, licenses)), ',') AS labels",
        "license_score AS score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report the matched items."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all occurrences of duplicate 200-byte substrings."""
    docs = read(spark, data_dir, "documents")
    return suffix_arrays.remove_repeated_bytes(docs, keep_first=False).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether they are typical of its language and source."""
    return outliers.with_outlier_verdicts(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with its identifiers pseudonymised using ``pseudonym_key``."""
    pseudonymised = pseudonyms.pseudonymise(
        read(spark, data_dir, "documents"), pseudonym_key(spark)
    )
    return pseudonymised.select("doc_id", "text", "n_pseudonyms")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a corpus-sized mix weighted by ``SOURCE_WEIGHTS``."""
    mix_plan = mixing.plan_mix(read(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "shard")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing word 13-grams that appear in earlier documents."""
    single_spaced = trim(regexp_replace("text", r"\s+", " "))
    return suffix_trees.remove_repeated_words(
        read(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2(single_spaced, 256).alias("kept_sha256"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text.

    The model defaults to ``SENTENCEPIECE_MODEL_FILE`` in the directory set by ``TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL_FILE
    )
    model = sentence_pieces.SentencePieceModel.load(path)
    return sentence_pieces.encode(read(spark, data_dir, "documents"), model).select(
        "doc_id",
        "n_tokens",
        sha2(array_join("ids", ","), 256).alias("ids_sha256"),
        sha2(sentence_pieces.decode_ids("ids", model), 256).alias("decoded_sha256"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets for every hundredth embedding."""
    is_anchor = col("vec_id") % ANCHOR_STEP == 0
    return mine_hard_negatives(read(spark, data_dir, "embeddings"), is_anchor)


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight for the benchmark and its rank in the 10% sample."""
    docs = read(spark, data_dir, "documents")
    target = read(spark, data_dir, "benchmark")
    weighted = resampling.with_importance(docs, target)
    return weighted.select("doc_id", "n_features", "weight", "score", "rank")


def _total_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
