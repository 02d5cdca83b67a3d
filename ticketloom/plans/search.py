"""Similarity search over tickets, using other tickets, complaints or free text as queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketloom.encoders import Encoder
from ticketloom.functions.text import clean_program
from ticketloom.learning.index import build_index, search_index
from ticketloom.learning.text_encoder import (
    BATCH_SIZE,
    SubwordEncoder,
    anchor_embeddings,
)
from ticketloom.operators.clusters import (
    PROGRAM_BLOCKING_KEYS,
    DEFAULT_THRESHOLD,
    as_items,
    label_issues,
)
from ticketloom.operators.complaints import (
    build_alert_corpus,
    assign_to_defects,
    prepare_complaint_items,
    duplicate_alerts,
    group_complaints,
)
from ticketloom.operators.embedding import embed
from ticketloom.plans.common import read_aligned_issues, resolve_output_dir
from ticketloom.plans.embed import learn_encoder
from ticketloom.runtime import lookup, materialize
from ticketloom.similarity.blocking import RANDOM_CELLS
from ticketloom.similarity.pairs import (
    find_similar_pairs,
    estimate_similarity_quantiles,
)
from ticketloom.similarity.search import compare_searches, nearest, nearest_others
from ticketloom.sources.tables import read_table

DEFAULT_TOP_K = 5

_HIT_COLUMNS = (
    "hit_rank",
    "hit_id AS source_row",
    "hit_key AS issue_key",
    "similarity",
)


def similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all likely duplicate pairs within each program, with their similarity scores."""
    pairs = find_similar_pairs(
        _build_corpus(read_aligned_issues(spark, data_dir)),
        PROGRAM_BLOCKING_KEYS,
        threshold,
    )
    return pairs.selectExpr(
        "id_a AS row_a", "id_b AS row_b", "program", "key_a", "key_b", "similarity"
    )


def approx_similar_pairs(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Approximate ``similar_pairs`` for programs too large to compare all pairs. May miss a few."""
    items = as_items(read_aligned_issues(spark, data_dir)).drop("issue_key")
    pairs = find_similar_pairs(items, PROGRAM_BLOCKING_KEYS, threshold, RANDOM_CELLS)
    return pairs.selectExpr("id_a AS row_a", "id_b AS row_b", "program", "similarity")


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise similarity quantiles per program, the baseline a threshold must exceed."""
    items = as_items(read_aligned_issues(spark, data_dir))
    return estimate_similarity_quantiles(
        items, PROGRAM_BLOCKING_KEYS, [0.5, 0.9, 0.99]
    ).selectExpr(
        "program",
        "pairs",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def nearest_issues(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each ticket's nearest neighbours within its program, excluding the ticket itself."""
    issues = _build_corpus(read_aligned_issues(spark, data_dir))
    hits = nearest_others(issues, PROGRAM_BLOCKING_KEYS, top_k)
    return hits.withColumnsRenamed({"id": "source_row", "hit_id": "hit_row"})


def complaint_search(
    spark: SparkSession, data_dir: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the most similar tickets in the same program for each customer complaint."""
    issues = _build_corpus(read_aligned_issues(spark, data_dir))
    hits = nearest(
        _load_complaint_items(spark, data_dir), issues, PROGRAM_BLOCKING_KEYS, top_k
    )
    return hits.selectExpr("id AS complaint_id", *_HIT_COLUMNS)


def approx_complaint_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build and save an ``index`` of tickets across all programs, then query it for each complaint."""
    index_dir = f"{resolve_output_dir(spark, output_dir)}/index"
    build_index(read_aligned_issues(spark, data_dir), index_dir)
    hits = search_index(_load_complaint_items(spark, data_dir), index_dir, top_k)
    return hits.selectExpr("id AS complaint_id", *_HIT_COLUMNS)


def embed_questions(
    queries: DataFrame, issues: DataFrame, encoder: Encoder
) -> DataFrame:
    """Embed non-blank queries whose program has aligned issues, and return materialized items.

    Args:
        queries: Must have a unique ``id``, the query text in ``summary``, and a ``program``.
        issues: Aligned issues. Must include ``summary`` when using a distilled encoder.
        encoder: Must use the same embedding space as the issue vectors.
    """
    queries = queries.withColumn("program", clean_program("program"))
    eligible_queries = queries.join(
        lookup(issues.select("program").distinct()), "program", "left_semi"
    )
    if not isinstance(encoder, SubwordEncoder):
        return materialize(as_items(embed(eligible_queries, encoder), "id")).frame
    query_items = materialize(
        as_items(embed(eligible_queries, encoder, BATCH_SIZE), "id")
    ).frame
    return materialize(
        anchor_embeddings(query_items, as_items(issues), PROGRAM_BLOCKING_KEYS, encoder)
    ).frame


def run_text_search(
    queries: DataFrame, issues: DataFrame, encoder: Encoder, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run a semantic search over the aligned issues for each query; see ``embed_questions``.

    If ``queries`` has no ``program`` column, each query is run against all tickets.

    Returns:
        The hits for each query, with an ``understood`` flag. The flag is false if every query word
        is out of vocabulary for a distilled encoder, in which case the hits are just typical tickets.
    """
    if "program" not in queries.columns:
        queries, issues = (
            df.withColumn("program", lit("*")) for df in (queries, issues)
        )
    query_items = embed_questions(queries, issues, encoder)
    hits = nearest(
        query_items, _build_corpus(issues), PROGRAM_BLOCKING_KEYS, top_k
    ).selectExpr("id", *_HIT_COLUMNS)
    if not isinstance(encoder, SubwordEncoder):
        return hits.withColumn("understood", lit(True))
    return hits.join(encoder.understood(query_items), "id")


def search_by_text(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    top_k: int = DEFAULT_TOP_K,
    output_dir: str | None = None,
) -> DataFrame:
    """Use each complaint's text to search for the most similar tickets in its program.

    If the encoder that produced the stored vectors is not given, one is distilled from them and
    saved to ``word_vectors``. It supports the languages that the tickets are written in.
    """
    hits = run_text_search(
        *_prepare_text_search_inputs(spark, data_dir, encoder, output_dir), top_k
    )
    return hits.withColumnRenamed("id", "complaint_id")


def duplicates_by_text(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return complaints whose text matches a known ticket, for use when no vector is supplied.

    The encoder is selected as in ``search_by_text``.
    """
    queries, issues, encoder = _prepare_text_search_inputs(
        spark, data_dir, encoder, output_dir
    )
    query_items = embed_questions(queries, issues, encoder)
    return duplicate_alerts(query_items, build_alert_corpus(issues), threshold)


def encoder_recall(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure text search recall per program against a search with the stored complaint vectors.

    The encoder is selected as in ``search_by_text``. Complaints are never used to train it.
    """
    queries, issues, encoder = _prepare_text_search_inputs(
        spark, data_dir, encoder, output_dir
    )
    query_items = embed_questions(queries, issues, encoder)
    reference_items = _load_complaint_items(spark, data_dir)
    return compare_searches(
        query_items,
        reference_items,
        _build_corpus(issues),
        PROGRAM_BLOCKING_KEYS,
        DEFAULT_TOP_K,
        threshold,
    )


def assign_complaints(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Assign each complaint to a known defect if it is similar to all of that defect's tickets."""
    issues = read_aligned_issues(spark, data_dir)
    complaints = read_table(spark, data_dir, "complaints")
    return assign_to_defects(
        complaints, label_issues(issues, threshold).frame, issues, threshold
    )


def complaint_clusters(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster similar complaints within each program."""
    return group_complaints(read_table(spark, data_dir, "complaints"), threshold)


def _build_corpus(issues: DataFrame) -> DataFrame:
    return as_items(issues).withColumnRenamed("issue_key", "key")


def _load_complaint_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        prepare_complaint_items(read_table(spark, data_dir, "complaints"))
    ).frame


def _prepare_text_search_inputs(
    spark: SparkSession, data_dir: str, encoder: Encoder | None, output_dir: str | None
) -> tuple[DataFrame, DataFrame, Encoder]:
    """Return the complaint queries, aligned issues and encoder, training one if none is given."""
    issues = read_aligned_issues(spark, data_dir, "summary")
    complaints = read_table(spark, data_dir, "complaints")
    queries = complaints.selectExpr(
        "complaint_id AS id", "program", "summary"
    ).distinct()
    return (
        queries,
        issues,
        encoder or learn_encoder(issues, resolve_output_dir(spark, output_dir)),
    )
