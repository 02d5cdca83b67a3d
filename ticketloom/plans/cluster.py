"""Jobs that cluster duplicate issues and report on the clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, sort_array

from ticketloom.errors import InvalidInput
from ticketloom.functions.dates import found_day
from ticketloom.functions.text import clean_program, null_to_empty, strip, words
from ticketloom.functions.vectors import is_valid_vector
from ticketloom.operators import clusters, verdicts
from ticketloom.operators.alignment import align
from ticketloom.operators.clusters import (
    PROGRAM_BLOCKING_KEYS,
    DEFAULT_THRESHOLD,
    as_items,
    label_issues,
)
from ticketloom.operators.history import filter_nonblank_keys
from ticketloom.ordering import collect_ordered_lists
from ticketloom.plans.common import (
    JobResult,
    read_aligned_issues,
    finish_job,
    read_issues_and_vectors,
    resolve_output_dir,
)
from ticketloom.plans.embed import STORED_ENCODER
from ticketloom.runtime import lookup, materialize, get_vector_dimension
from ticketloom.similarity.blocking import RANDOM_CELLS, RARE_WORDS
from ticketloom.similarity.linkage import complete_linkage, compute_linkage_merges
from ticketloom.similarity.pairs import validate_threshold, find_linked_families
from ticketloom.sinks.editions import Table
from ticketloom.sinks.report import write_report
from ticketloom.sources.tables import read_table
from ticketloom.sources.text_files import read_lines

_LABEL_COLUMNS = (
    "source_row",
    "issue_key",
    "program",
    "cluster_id",
    "int(size) AS size",
)


def run_clustering(
    issues: DataFrame,
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    dimension: int | None = None,
    stop_on_faults: bool = False,
    output_dir: str | None = None,
) -> JobResult:
    """Validate the vectors, cluster each program's issues, then audit and list the clusters.

    Invalid vectors are skipped and counted, and listed in ``vector_faults`` if ``output_dir`` is
    set. With ``stop_on_faults`` they fail the run instead.
    """
    validate_threshold(threshold)
    aligned = align(issues, vectors, dimension=dimension, stop_on_faults=stop_on_faults)
    if output_dir:
        Table(issues.sparkSession, f"{output_dir}/vector_faults").replace(
            aligned.faults
        )
    labels = label_issues(aligned.issues, threshold)
    counts = aligned.counts | {
        name: labels.metrics[name] for name in ("clusters", "clustered")
    }
    return finish_job("cluster", clusters.list_clusters(labels), counts)


def cluster_issues(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    stop_on_faults: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Find each program's duplicate clusters, in which all pairwise similarities exceed the threshold."""
    inputs = read_issues_and_vectors(spark, data_dir)
    options = {"stop_on_faults": stop_on_faults, "output_dir": output_dir}
    return run_clustering(*inputs, threshold, **options).rows


def cluster_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder_name: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    single_file: bool = False,
    stop_on_faults: bool = False,
) -> DataFrame:
    """Write a text report of the duplicate clusters to ``report`` and return the written lines.

    The title uses ``encoder_name``, falling back to the encoder recorded with the vectors.
    """
    duplicate_clusters = cluster_issues(
        spark, data_dir, threshold, stop_on_faults, output_dir
    )
    vectors = read_table(spark, data_dir, "issue_vectors")
    if encoder_name is None and "encoder" in vectors.columns:
        encoder_name = vectors.agg(F.max("encoder")).first()[0]
    encoder_name = encoder_name or STORED_ENCODER
    report_dir = f"{resolve_output_dir(spark, output_dir)}/report"
    return read_lines(
        spark,
        write_report(
            duplicate_clusters, report_dir, encoder_name, threshold, single_file
        ),
    )


def cluster_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Cluster all issues at a stricter default threshold and write ``labels`` for downstream jobs."""
    labels = label_issues(
        read_aligned_issues(spark, data_dir), threshold
    ).frame.selectExpr(*_LABEL_COLUMNS)
    return (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/labels")
        .replace(labels)
        .frame
    )


def cluster_totals(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count clusters and duplicates per program, as a measure of the manual work saved."""
    return clusters.summarize_by_program(
        label_issues(read_aligned_issues(spark, data_dir), threshold).frame
    )


def cluster_audit(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Recompute each cluster's least similar pair and mean similarity from the vectors."""
    issues = read_aligned_issues(spark, data_dir)
    labels = label_issues(issues, threshold).frame.where("size > 1")
    return clusters.audit_clusters(labels, issues, threshold)


def cluster_representatives(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Select the most representative ticket of each cluster."""
    labels = label_issues(
        read_aligned_issues(spark, data_dir, "summary"), threshold
    ).frame
    return clusters.select_representatives(labels).select(
        "cluster_id",
        "program",
        col("size").cast("int"),
        "source_row",
        "issue_key",
        null_to_empty(strip("summary")).alias("summary"),
        col("weakest").alias("worst_similarity"),
    )


def cross_program_matches(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match clusters across programs. A match suggests a shared part or software."""
    issues = read_aligned_issues(spark, data_dir)
    return clusters.match_across_programs(
        label_issues(issues, threshold).frame, issues, threshold
    )


def misfiled_issues(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find tickets with duplicates only in other programs, suggesting a blank or wrong program."""
    return clusters.find_misfiled(read_aligned_issues(spark, data_dir), threshold)


def threshold_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (80, 85, 90, 95)
) -> DataFrame:
    """Compare each program's clusters at several thresholds, for threshold tuning."""
    return clusters.sweep_thresholds(read_aligned_issues(spark, data_dir), percents)


def merge_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Write the dendrogram to ``merges``. It can be cut at any higher threshold to get clusters."""
    merges = compute_linkage_merges(
        as_items(read_aligned_issues(spark, data_dir)), PROGRAM_BLOCKING_KEYS, threshold
    )
    dendrogram = merges.selectExpr(
        "merged_id", "kept_id", "program", "similarity", "int(size) AS size"
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, output_dir)}/merges")
        .replace(dendrogram)
        .frame
    )


def related_groups(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group related issues by the connected components of the similarity graph."""
    components = find_linked_families(
        as_items(read_aligned_issues(spark, data_dir)), PROGRAM_BLOCKING_KEYS, threshold
    )
    return components.selectExpr(
        "id AS source_row",
        "issue_key",
        "program",
        "family AS group_id",
        "family_size AS group_size",
        "links",
    )


def approx_clusters(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Approximate the labels for programs too large to compare all pairs. May miss a few duplicates."""
    labels = label_issues(read_aligned_issues(spark, data_dir), threshold, RANDOM_CELLS)
    return labels.frame.select("source_row", "issue_key", "program", "cluster_id")


def cluster_by_wording(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Cluster tickets by the lexical similarity of their summaries, for use without vectors."""
    return (
        _build_lexical_labels(spark, data_dir, threshold)
        .where("size > 1")
        .selectExpr(*_LABEL_COLUMNS)
    )


def cluster_agreement(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Measure the agreement between vector-based and lexical clusters in each program."""
    vector_labels = label_issues(read_aligned_issues(spark, data_dir), threshold).frame
    return clusters.compare_labellings(
        vector_labels, _build_lexical_labels(spark, data_dir, threshold)
    )


def cluster_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.25
) -> DataFrame:
    """Cluster a generic embeddings table within each label, using a low default threshold."""
    is_valid = is_valid_vector("embedding", get_vector_dimension(spark))
    vectors = read_table(spark, data_dir, "embeddings").where(is_valid)
    items = as_items(vectors, "vec_id").withColumn(
        "group", null_to_empty(col("label").cast("string"))
    )
    labels = complete_linkage(items, ["group"], threshold)
    members = labels.frame.where("size > 1")
    group_cols = ["cluster_id", "label", "size"]
    return collect_ordered_lists(
        members, group_cols, "id", "id", "ids", labels.metrics["largest"]
    ).selectExpr(
        "cluster_id", "label", "int(size) AS size", "array_join(ids, ', ') AS members"
    )


def run_review(
    issues: DataFrame,
    vectors: DataFrame,
    reviews: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Cluster with verdicts as must-link and cannot-link constraints, and write ``reviewed_labels``.

    ``conflicts`` counts the rejected pairs within a cluster, which occur only when confirmed pairs
    link them transitively. These verdicts are written to ``unheeded_verdicts`` as ``overruled``,
    along with those ignored as ``unknown_key`` or ``other_program``. Invalid vectors are listed in
    ``vector_faults``.

    Raises:
        InvalidInput: If there are issues but none has a valid vector. No output is written.
    """
    validate_threshold(threshold)
    spark = issues.sparkSession
    aligned = align(issues, vectors)
    if not aligned.counts["aligned"] and not issues.isEmpty():
        raise InvalidInput("none of the issues has a vector")
    pairs = materialize(
        verdicts.build_reviewed_pairs(reviews, aligned.issues).selectExpr(
            "key_a",
            "key_b",
            "is_duplicate",
            "a.program = b.program AS counts",
            "a.source_row AS a",
            "b.source_row AS b",
        )
    ).frame
    labels = verdicts.cluster_with_constraints(
        aligned.issues, pairs.where("counts"), threshold
    )

    labelled_pairs = pairs.join(labels.toDF("a", "cluster_id"), "a").join(
        labels.toDF("b", "other"), "b"
    )
    labelled_pairs = materialize(
        labelled_pairs.selectExpr(
            "*", "NOT is_duplicate AND cluster_id = other AS overruled"
        )
    )
    conflicts = labelled_pairs.frame.groupBy("cluster_id").agg(
        count_if("overruled").alias("conflicts")
    )
    sizes = labels.groupBy("cluster_id").agg(count("*").alias("size"))
    reviewed_labels = (
        aligned.issues.join(labels, "source_row")
        .join(lookup(sizes.join(conflicts, "cluster_id", "left")), "cluster_id")
        .selectExpr(*_LABEL_COLUMNS, "coalesce(conflicts, 0) AS conflicts")
    )
    reason = """CASE WHEN counts IS NULL THEN 'unknown_key'
                     WHEN NOT counts THEN 'other_program'
                     WHEN overruled THEN 'overruled' END"""
    verdict_cols = ["key_a", "key_b", "is_duplicate"]
    unapplied = verdicts.get_latest_verdicts(reviews).join(
        labelled_pairs.frame, verdict_cols, "left"
    )
    unapplied = unapplied.selectExpr(*verdict_cols, f"{reason} AS reason").dropna()

    Table(spark, f"{output_dir}/vector_faults").replace(aligned.faults)
    write_result = Table(spark, f"{output_dir}/unheeded_verdicts").replace(
        unapplied, overruled=expr("count_if(reason = 'overruled')")
    )
    table = Table(spark, f"{output_dir}/reviewed_labels")
    overruled_count = write_result.metrics["overruled"]
    counts = aligned.counts | {
        "overruled": overruled_count,
        "ignored": write_result.rows - overruled_count,
    }
    return finish_job(
        "review",
        table.replace(reviewed_labels).frame,
        counts,
        labels=table.current().path,
    )


def apply_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Cluster all issues subject to the review verdicts and write ``reviewed_labels``."""
    reviews = read_table(spark, data_dir, "duplicate_reviews")
    resolved_dir = resolve_output_dir(spark, output_dir)
    return run_review(
        *read_issues_and_vectors(spark, data_dir), reviews, resolved_dir, threshold
    ).rows


def run_cluster_update(
    labels_table: Table, issues: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> JobResult:
    """Upsert label changes for the aligned issues into a table keyed by ``source_row``.

    Returns a comparison of each cluster with the previous clusters.
    """
    previous_labels = labels_table.read()
    changes = materialize(
        clusters.compute_label_changes(previous_labels, issues, threshold)
    )
    if changes.rows:
        labels_table.upsert(changes.frame)
    comparison = clusters.compare_clusters(previous_labels, labels_table.read())
    return finish_job(
        "cluster update",
        comparison,
        {"relabelled": changes.rows},
        labels=labels_table.folder,
    )


def update_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    known_before: str = "2026-04-01",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Update the stored clusters and classify each as new, grown, regrouped or unchanged.

    If no labels exist for this threshold yet, the table is first initialized from the issues found
    before the ``known_before`` date.
    """
    issues = read_aligned_issues(spark, data_dir, "found_datetime")
    labels_table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/labels_{threshold}",
        ["source_row"],
    )
    if labels_table.current() is None:
        initial_issues = issues.where(
            found_day("found_datetime") < lit(known_before).cast("date")
        )
        labels_table.replace(
            label_issues(initial_issues.drop("found_datetime"), threshold).frame
        )
    return run_cluster_update(
        labels_table, issues.drop("found_datetime"), threshold
    ).rows


def _build_lexical_labels(
    spark: SparkSession, data_dir: str, threshold: float
) -> DataFrame:
    items = filter_nonblank_keys(read_table(spark, data_dir, "issue_rows")).select(
        col("source_row").alias("id"),
        "issue_key",
        clean_program("program").alias("program"),
        sort_array(words("summary")).alias("features"),
    )
    items_with_tokens = materialize(items).frame.where("size(features) > 0")
    labels = complete_linkage(
        items_with_tokens, PROGRAM_BLOCKING_KEYS, threshold, RARE_WORDS
    ).frame
    return labels.withColumnRenamed("id", "source_row")
