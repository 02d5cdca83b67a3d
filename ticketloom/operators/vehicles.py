"""Per-vehicle analytics: repeated defects and complaint sessionization."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from ticketloom.functions.dates import found_day
from ticketloom.functions.text import is_blank, known_vin
from ticketloom.kernels.batches import ComparisonRanges, factorize
from ticketloom.kernels.spaces import DenseVectorSpace
from ticketloom.operators.clusters import DEFAULT_THRESHOLD, as_items
from ticketloom.ordering import first_row, top_rows
from ticketloom.similarity.pairs import validate_threshold
from ticketloom.similarity.tiles import (
    take_columns,
    build_probe_tiling,
    with_fingerprint,
)

EPISODE_GAP_HOURS = 168


def find_repeated_defects(
    issues: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match each issue to the latest earlier similar issue with the same VIN and a different key.

    Args:
        issues: Aligned issues with ``vin``, ``found_datetime`` and ``frs``.
    """
    validate_threshold(threshold)
    items = as_items(issues).select(
        "id",
        "features",
        "program",
        "issue_key",
        known_vin("vin").alias("vin"),
        unix_date(found_day("found_datetime")).alias("day"),
        when(~is_blank("frs"), col("frs")).alias("frs"),
    )
    items = items.dropna(subset=["vin", "day"])
    vehicle_keys = ["program", "vin"]

    def prune_candidates(df: DataFrame) -> DataFrame:
        """Keep only the same-day duplicates that can match: the last, and the last with another key."""
        dedup_keys = ["fingerprint", "day"]
        latest_first = [desc("id")]
        latest_per_key = first_row(
            with_fingerprint(df, vehicle_keys), [*dedup_keys, "issue_key"], latest_first
        )
        return top_rows(latest_per_key, dedup_keys, latest_first, 2, "place").select(
            *df.columns
        )

    def kernel(table: pa.Table, task: np.ndarray) -> Iterator[dict]:
        ranges = ComparisonRanges(task, table["side"].to_numpy())
        day = table["day"].to_numpy()
        key = factorize(table["issue_key"])
        for rows, columns, scores in DenseVectorSpace(table["features"]).scores_above(
            ranges, threshold
        ):
            eligible = (day[columns] < day[rows, None]) & (
                key[columns] != key[rows, None]
            )
            latest = np.where(
                eligible & (scores > threshold), np.arange(len(columns)), -1
            ).max(1)
            matched = np.flatnonzero(latest >= 0)
            current = rows[matched]
            previous = columns[latest[matched]]
            yield take_columns(table, ["id", "vin"], current) | {
                "previous_row": table["id"].take(previous),
                "days_between": day[current] - day[previous],
                "similarity": scores[matched, latest[matched]],
                "same_frs": pc.equal(
                    table["frs"].take(current), table["frs"].take(previous)
                ),
            }

    tiling = build_probe_tiling(items, items, vehicle_keys, prune_candidates)
    output_schema = (
        "previous_row bigint, days_between int, similarity double, same_frs boolean"
    )
    repeats = tiling.run(kernel, output_schema, keep=["id", "vin"], order=["day", "id"])
    if tiling.is_split:
        repeats = first_row(repeats, ["id"], ["days_between", desc("previous_row")])
    return repeats.withColumnRenamed("id", "source_row")


def aggregate_visits(
    complaints: DataFrame, gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Pre-aggregate each vehicle's complaints into time buckets too short to span an episode gap."""
    time_bucket = floor(unix_seconds("reported_at") / (gap_hours * 3600))
    return (
        complaints.select(known_vin("vin").alias("vin"), "reported_at")
        .dropna()
        .groupBy("vin", time_bucket.alias("stretch"))
        .agg(
            F.min("reported_at").alias("started_at"),
            F.max("reported_at").alias("ended_at"),
            count("*").alias("complaints"),
        )
        .drop("stretch")
    )


def merge_episodes(
    intervals: DataFrame, gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Sessionize ``aggregate_visits`` output and existing episodes by vehicle.

    Intervals at most ``gap_hours`` apart are merged into one episode.
    """
    window = Window.partitionBy("vin").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("started_at") - unix_micros(previous_end)
    return (
        intervals.withColumn("opens", gap_micros > gap_hours * 3600 * 10**6)
        .withColumn("episode", count_if("opens").over(window))
        .groupBy("vin", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("complaints").alias("complaints"),
        )
        .drop("episode")
    )
