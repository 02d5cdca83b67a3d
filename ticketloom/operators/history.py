"""Tracks changes to tickets across fetches and to allowlists across versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from ticketloom.functions.dates import utc_day
from ticketloom.functions.text import clean_program, null_to_empty, strip
from ticketloom.operators.allowlist import Allowlist, ValidatedFiles
from ticketloom.operators.defects import is_open
from ticketloom.operators.fields import TEXT_FIELDS
from ticketloom.operators.matching import (
    select_best_pair,
    issue_columns,
    build_candidate_pairs,
)
from ticketloom.ordering import first_row, group_size_bound, look_back
from ticketloom.runtime import lookup, materialize
from ticketloom.schemas import ISSUE_HEADERS


def filter_nonblank_keys(df: DataFrame) -> DataFrame:
    """Trim ``issue_key`` and drop the rows where it is blank."""
    return df.withColumn("issue_key", strip("issue_key")).where("issue_key != ''")


def get_latest_per_key(issues: DataFrame) -> DataFrame:
    """Deduplicate an issue table by ``issue_key``, keeping the last exported row."""
    return first_row(filter_nonblank_keys(issues), ["issue_key"], [desc("source_row")])


def diff_allowlist_versions(validated: ValidatedFiles) -> DataFrame:
    """Return the pairs each accepted allowlist file adds or drops versus its team's previous file."""
    accepted_files = validated.files.where("NOT refused")
    version_pairs = _explode_version_pairs(
        accepted_files, "team", ["listed_on", "file_id"], "file_id"
    )
    change = "CASE WHEN every(is_later) THEN 'added' WHEN every(NOT is_later) THEN 'dropped' END"
    return (
        validated.entries.selectExpr("file_id AS shown_id", "vin", "frs")
        .join(version_pairs, "shown_id")
        .groupBy("file_id", "vin", "frs", "team", "listed_on", "previous_file_id")
        .agg(expr(change).alias("change"))
        .where("change IS NOT NULL")
    )


def diff_pulls(pulls: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the tickets added, removed or changed since the previous pull of the same search.

    Args:
        pulls: ``pull_id`` and ``search_name`` of the complete pulls.
        tickets: Their issues with ``TEXT_FIELDS``. For duplicate keys, the last row is used.
    """
    version_pairs = _explode_version_pairs(pulls, "search_name", ["pull_id"], "pull_id")
    latest_values = f"max_by(struct({', '.join(TEXT_FIELDS)}), issue_offset)"
    return (
        filter_nonblank_keys(tickets.withColumnRenamed("pull_id", "shown_id"))
        .join(version_pairs, "shown_id")
        .groupBy("pull_id", "issue_key", "previous_pull_id")
        .agg(
            expr(f"{latest_values} FILTER (WHERE NOT is_later) AS old"),
            expr(f"{latest_values} FILTER (WHERE is_later) AS new"),
        )
        .where("NOT old <=> new")
        .selectExpr(
            "pull_id",
            "issue_key",
            "previous_pull_id",
            "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed')) AS change",
            "old.status AS old_status",
            "new.status AS new_status",
        )
    )


def build_status_history(tickets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per run of a ticket's fetches with the same status."""
    keys = ["issue_key"]
    order = ["fetched_at", "record_id"]
    fetches = materialize(
        filter_nonblank_keys(tickets).select(*keys, *order, "status").dropna()
    )
    max_rows = group_size_bound(fetches, keys)

    is_run_start = expr("int(NOT status <=> before)")
    lagged = look_back(
        fetches.frame, keys, order, lasts={"before": col("status")}, max_rows=max_rows
    )
    runs = (
        look_back(
            lagged, keys, order, sums={"earlier": is_run_start}, max_rows=max_rows
        )
        .groupBy(
            *keys,
            (col("earlier") + is_run_start).cast("int").alias("version_no"),
            "status",
        )
        .agg(F.min("fetched_at").alias("valid_from"), count("*").alias("records"))
    )
    history = look_back(
        runs,
        keys,
        [desc("version_no")],
        lasts={"valid_to": col("valid_from")},
        max_rows=max_rows,
    )
    return history.select(
        *keys, "version_no", "status", "valid_from", "valid_to", "records"
    )


def backlog_by_day(tickets: DataFrame) -> DataFrame:
    """Compute each program's open-ticket backlog at the end of every UTC day on which it changed.

    A ticket's latest readable fetch determines its backlog. Only transitions into and out of
    backlogs are aggregated, so the cost does not grow with how long a ticket stays open.

    Returns:
        The ``entered``, ``exited`` and ``open_issues`` counts, and ``mean_age_days``, the mean time
        since the open tickets last entered the backlog (null if the backlog is empty).
    """
    backlog_program = when(is_open(), clean_program("program"))
    daily_states = (
        filter_nonblank_keys(tickets)
        .where("readable")
        .groupBy("issue_key", unix_date(utc_day("fetched_at")).alias("day"))
        .agg(
            max_by(
                null_to_empty(backlog_program), struct("fetched_at", "record_id")
            ).alias("backlog")
        )
    )
    # Each ticket or program has at most one row per day, so these windows stay small despite skew.
    ticket_window = Window.partitionBy("issue_key").orderBy("day")
    previous_backlog = lag("backlog", 1, "").over(ticket_window)
    transitions = daily_states.withColumn("before", previous_backlog).where(
        "backlog != before"
    )
    deltas = (
        "stack(2, backlog, 1, day, before, -1, -since) AS (program, change, entry_days)"
    )
    program_window = Window.partitionBy("program").orderBy("day")
    return (
        transitions.withColumn("since", lag("day").over(ticket_window))
        .selectExpr("day", deltas)
        .where("program != ''")
        .groupBy("program", "day")
        .agg(
            expr("count_if(change > 0) AS entered"),
            expr("count_if(change < 0) AS exited"),
            F.sum(F.sum("change")).over(program_window).alias("open_issues"),
            F.sum(F.sum("entry_days")).over(program_window).alias("entry_days"),
        )
        .selectExpr(
            "program",
            "date_from_unix_date(day) AS backlog_day",
            "entered",
            "exited",
            "open_issues",
            "try_divide(day * open_issues - entry_days, open_issues) AS mean_age_days",
        )
    )


def compute_open_durations(tickets: DataFrame) -> DataFrame:
    """Compute how many UTC days each ticket stayed open after it was first fetched as open.

    Returns:
        The ``issue_key``, its normalized ``program`` at that first fetch, ``open_days``, and
        ``ended``. Tickets that never closed are censored at their last fetch. Reopenings are ignored.
    """
    fetches = materialize(
        filter_nonblank_keys(tickets)
        .where("status IS NOT NULL")
        .select("issue_key", "program", struct("fetched_at", "record_id"), is_open())
        .toDF("issue_key", "program", "fetch", "is_open")
    ).frame
    # Aggregate and join, since a window would shuffle all fetches of a hot key to one partition.
    first_open_fetches = (
        fetches.where("is_open")
        .groupBy("issue_key")
        .agg(F.min("fetch").alias("start"), clean_program(min_by("program", "fetch")))
        .toDF("issue_key", "start", "program")
    )
    closed_at = expr(
        "min(fetch.fetched_at) FILTER (WHERE NOT is_open AND fetch > start)"
    )
    start_time = F.min("start.fetched_at")
    end_time = coalesce(closed_at, F.max("fetch.fetched_at"))
    open_days = datediff(utc_day(end_time), utc_day(start_time))
    return (
        fetches.drop("program")
        .join(lookup(first_open_fetches), "issue_key")
        .groupBy("issue_key", "program")
        .agg(open_days.alias("open_days"), closed_at.isNotNull().alias("ended"))
    )


def survival_by_program(durations: DataFrame) -> DataFrame:
    """Compute each program's Kaplan-Meier survival curve from ``compute_open_durations`` output.

    Returns:
        For each observed ``open_days``, the number of tickets ``at_risk`` (open at least that long),
        the numbers ``finished`` and ``censored`` at exactly that duration, and ``open_share``, the
        estimated share still open afterwards.
    """
    # Each program has at most one row per day, so these windows stay small despite skew.
    asc_window = "OVER (PARTITION BY program ORDER BY open_days)"
    desc_window = "OVER (PARTITION BY program ORDER BY open_days DESC)"
    # ln(0) is undefined, but a zero factor leaves no tickets at risk, so it is always the last row.
    survival = (
        f"if(finished = at_risk, 0D, exp(sum(ln(1 - finished / at_risk)) {asc_window}))"
    )
    return (
        durations.groupBy("program", "open_days")
        .agg(
            expr(f"sum(count(*)) {desc_window} AS at_risk"),
            expr("count_if(ended) AS finished"),
            expr("count_if(NOT ended) AS censored"),
        )
        .withColumn("open_share", expr(survival))
    )


def keyed_issues(issues: DataFrame) -> DataFrame:
    """Deduplicate an exported issue table by key and replace nulls with empty strings."""
    return get_latest_per_key(issues).select(
        *(null_to_empty(name).alias(name) for name in ISSUE_HEADERS)
    )


def compute_merge_actions(
    target: DataFrame, tickets: DataFrame, allowlist: Allowlist
) -> DataFrame:
    """Compute the action for each key when merging fetched tickets into a ``keyed_issues`` table.

    The latest readable fetch of each key is the merge source. ``action`` is ``inserted``,
    ``updated``, ``unchanged``, or ``deleted`` if the ticket is no longer on the allowlist.
    """
    readable = filter_nonblank_keys(tickets).where("readable")
    latest = first_row(readable, ["issue_key"], [desc("fetched_at"), desc("record_id")])
    source = select_best_pair(build_candidate_pairs(latest, allowlist), ["issue_key"])
    values = (
        f"struct({', '.join(name for name in ISSUE_HEADERS if name != 'issue_key')})"
    )
    action = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN NOT listed THEN 'deleted'
             WHEN fetched != stored THEN 'updated'
             ELSE 'unchanged' END"""
    return (
        source.select(*issue_columns(), "listed")
        .selectExpr("issue_key", f"{values} AS fetched", "listed")
        .join(
            target.selectExpr("issue_key", f"{values} AS stored"), "issue_key", "full"
        )
        .where("listed OR stored IS NOT NULL")
        .selectExpr(
            "issue_key", "if(listed, fetched, stored) AS shown", f"{action} AS action"
        )
        .select("issue_key", "shown.*", "action")
    )


def _explode_version_pairs(
    versions: DataFrame, partition_col: str, order: Sequence[str], id_col: str
) -> DataFrame:
    """Emit two rows per consecutive pair of versions, one with each version's ID as ``shown_id``."""
    previous_col = f"previous_{id_col}"
    lagged = look_back(
        versions, [partition_col], order, lasts={previous_col: col(id_col)}
    )
    stack_expr = (
        f"stack(2, {id_col}, true, {previous_col}, false) AS (shown_id, is_later)"
    )
    return lookup(
        lagged.where(f"{previous_col} IS NOT NULL").selectExpr("*", stack_expr)
    )
