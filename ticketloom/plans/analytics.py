"""Trend, root cause and triage analytics on issues and their duplicate clusters.

The defect queries cluster the issues first. To reuse one clustering across several queries, pass
the result of ``cluster_labels`` as ``labels``.
"""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.operators import defects, trends, verdicts
from ticketloom.operators.alignment import align
from ticketloom.operators.clusters import DEFAULT_THRESHOLD, label_issues
from ticketloom.operators.complaints import rank_escaped_defects, unusable_complaints
from ticketloom.operators.vehicles import find_repeated_defects
from ticketloom.plans.common import (
    JobResult,
    read_aligned_issues,
    read_fetched_tickets,
    finish_job,
    read_issues_and_vectors,
    resolve_output_dir,
)
from ticketloom.runtime import MaterializedFrame, run_concurrently, materialize
from ticketloom.schemas import FieldIds
from ticketloom.similarity.pairs import validate_threshold
from ticketloom.sinks.editions import Table
from ticketloom.sources.tables import read_table

Labels = DataFrame | None


def recurring_defects(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    labels: Labels = None,
) -> DataFrame:
    """Rank defects seen on multiple vehicles, with their spread and duration."""
    members = _load_cluster_members(
        spark, data_dir, threshold, labels, "vin", "found_datetime"
    )
    return defects.rank_recurring_defects(members)


def rising_defects(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    labels: Labels = None,
) -> DataFrame:
    """Find the weeks in which a defect's ticket count spikes."""
    members = _load_cluster_members(
        spark, data_dir, threshold, labels, "found_datetime"
    )
    return defects.find_rising_defects(members.frame)


def returned_defects(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    labels: Labels = None,
) -> DataFrame:
    """Find likely regressions: open tickets that duplicate an older, fixed ticket."""
    members = _load_cluster_members(
        spark, data_dir, threshold, labels, "status", "found_datetime"
    )
    return defects.find_regressions(members.frame)


def triage_queue(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    labels: Labels = None,
) -> DataFrame:
    """Build each program's triage queue, deduplicated to one entry per open defect."""
    members = _load_cluster_members(
        spark, data_dir, threshold, labels, "severity", "status"
    )
    return defects.build_triage_queue(members)


def cluster_keywords(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    labels: Labels = None,
) -> DataFrame:
    """Extract the three keywords that best distinguish each cluster within its program."""
    members = _load_cluster_members(spark, data_dir, threshold, labels, "summary")
    return defects.extract_keywords(members.frame)


def cluster_frs_lift(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    labels: Labels = None,
) -> DataFrame:
    """Compute the lift (over-representation) of each FRS code in each cluster."""
    members = _load_cluster_members(spark, data_dir, threshold, labels, "frs")
    return defects.compute_code_lift(members.frame)


def defect_cooccurrence(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    labels: Labels = None,
) -> DataFrame:
    """Find pairs of defects that co-occur on the same vehicles."""
    members = _load_cluster_members(spark, data_dir, threshold, labels, "vin")
    return defects.find_cooccurring_defects(members.frame)


def run_escaped_defects(
    issues: DataFrame,
    vectors: DataFrame,
    complaints: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> JobResult:
    """Rank the defects reported in customer complaints, and quarantine invalid input.

    Rejected records are listed in ``vector_faults`` and ``unusable_complaints`` under ``output_dir``.
    """
    validate_threshold(threshold)
    spark = issues.sparkSession
    aligned = align(issues, vectors, ["found_datetime"])
    quarantine_table = Table(spark, f"{output_dir}/unusable_complaints")
    labels, quarantined, _ = run_concurrently(
        spark,
        lambda: label_issues(aligned.issues, threshold),
        lambda: quarantine_table.replace(unusable_complaints(complaints)),
        lambda: Table(spark, f"{output_dir}/vector_faults").replace(aligned.faults),
    )
    ranked = rank_escaped_defects(complaints, labels.frame, aligned.issues, threshold)
    counts = aligned.counts | {"unusable_complaints": quarantined.rows}
    return finish_job(
        "escaped defects", ranked, counts, set_aside=quarantine_table.current().path
    )


def escaped_defects(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank defects that reached customers, showing whether and how early testing detected them."""
    inputs = *read_issues_and_vectors(spark, data_dir), read_table(
        spark, data_dir, "complaints"
    )
    return run_escaped_defects(
        *inputs, resolve_output_dir(spark, output_dir), threshold
    ).rows


def vehicle_repeats(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find tickets that repeat an earlier defect on the same vehicle, and flag FRS changes."""
    issues = read_aligned_issues(spark, data_dir, "vin", "found_datetime", "frs")
    return find_repeated_defects(issues, threshold)


def program_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly ticket counts for each program."""
    return trends.weekly_counts(read_table(spark, data_dir, "issue_rows"))


def issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and affected vehicles by program, severity and status, with subtotals."""
    return trends.subtotals(read_table(spark, data_dir, "issue_rows"))


def same_summary_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate summaries within each program."""
    return trends.repeated_summaries(read_table(spark, data_dir, "issue_rows"))


def approx_vehicle_counts(
    spark: SparkSession, data_dir: str, field_ids: FieldIds = FieldIds()
) -> DataFrame:
    """Estimate distinct ticket and vehicle counts per program and month from the raw archive."""
    return trends.estimate_reach(
        read_fetched_tickets(spark, data_dir, field_ids, "program", "vins")
    )


def threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at each threshold, using review verdicts as ground truth."""
    reviews = read_table(spark, data_dir, "duplicate_reviews")
    return verdicts.calibrate_thresholds(
        verdicts.build_reviewed_pairs(reviews, read_aligned_issues(spark, data_dir))
    )


def confirmed_groups(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group confirmed duplicates under a master ticket, and flag complete-linkage violations."""
    issues = read_aligned_issues(spark, data_dir)
    pairs = verdicts.build_reviewed_pairs(
        read_table(spark, data_dir, "duplicate_reviews"), issues
    )
    return verdicts.group_confirmed_pairs(pairs, issues, threshold)


def cluster_disagreements(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the pairs whose cluster labels contradict their review verdict, with the cause."""
    issues = read_aligned_issues(spark, data_dir)
    labels = label_issues(issues, threshold).frame.select("source_row", "cluster_id")
    reviews = read_table(spark, data_dir, "duplicate_reviews")
    pairs = verdicts.build_reviewed_pairs(reviews, issues.join(labels, "source_row"))
    return verdicts.find_disagreements(pairs, threshold)


def _load_cluster_members(
    spark: SparkSession, data_dir: str, threshold: float, labels: Labels, *columns: str
) -> MaterializedFrame:
    """Return cluster labels with the requested issue columns, computing labels if none are given."""
    if labels is None:
        return label_issues(read_aligned_issues(spark, data_dir, *columns), threshold)
    issues = read_table(spark, data_dir, "issue_rows").select("source_row", *columns)
    return materialize(labels.join(issues, "source_row"))
