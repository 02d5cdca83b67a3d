"""Connected components of a graph of any size and diameter."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, xxhash64

from ticketloom.kernels.forest import union_components
from ticketloom.runtime import TaskLimits, MaterializedFrame, lookup, materialize, spill

_TASKS_PER_LIMIT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in the edge list ``(a, b)`` with the smallest id in its component.

    Each task computes the components of its local edges, and each node is labeled with the
    lowest-ranked node that any task connected it to. The graph is contracted by these labels and
    the process repeats until no labels conflict. Each further round uses a new pseudo-random
    ranking, which removes a constant fraction of the nodes even from a long chain (Bögeholz, Brand
    and Todor 2020, arXiv:1802.09478).

    Returns:
        A materialized DataFrame of ``id`` and ``component``.
    """
    graph = materialize(edges.select("a", "b"))
    label_maps = [_compute_node_labels(graph, seed=0)]
    while label_maps[-1].metrics["disputed"]:
        graph = spill(_relabel_edges(graph.frame, label_maps[-1].lookup()))
        label_maps.append(_compute_node_labels(graph, seed=len(label_maps)))

    labels = label_maps.pop().frame.select("id", "name").toDF("id", "component")
    if not label_maps:
        return labels
    for label_map in reversed(label_maps):
        joined = label_map.frame.join(
            labels.withColumnRenamed("id", "name"), "name", "left"
        )
        labels = spill(
            joined.selectExpr("id", "coalesce(component, name) AS component")
        ).frame
    min_ids = lookup(labels.groupBy("component").agg(F.min("id").alias("smallest")))
    components = labels.join(min_ids, "component").selectExpr(
        "id", "smallest AS component"
    )
    return materialize(components).frame


def _compute_node_labels(graph: MaterializedFrame, seed: int) -> MaterializedFrame:
    """Compute each node's label (``name``). Seed 0 ranks by id, so its labels may be final."""
    max_edges = TaskLimits.of(graph.frame.sparkSession).task_links
    # Coalesce small partitions: the more edges a task sees, the fewer label conflicts remain.
    edges = graph.frame.coalesce(_TASKS_PER_LIMIT * graph.rows // max_edges + 1)
    ranks = [
        xxhash64(lit(seed), endpoint) if seed else col(endpoint) for endpoint in "ab"
    ]

    def label_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(np.column_stack(batch.columns))
            if sum(map(len, buffer)) >= max_edges:
                yield _label_local_components(np.concatenate(buffer))
                buffer = []
        if buffer:
            yield _label_local_components(np.concatenate(buffer))

    labels = (
        edges.select("a", "b", ranks[0].alias("rank_a"), ranks[1].alias("rank_b"))
        .mapInArrow(label_partition, "id bigint, name bigint, rank bigint")
        .groupBy("id")
        .agg(
            expr("min_by(name, rank) AS name"),
            expr("min(name) != max(name) AS disputed"),
        )
    )
    return spill(labels, disputed=count_if("disputed"))


def _label_local_components(edges: np.ndarray) -> pa.RecordBatch:
    ids, first_indices, inverse = np.unique(
        edges[:, :2].ravel(), return_index=True, return_inverse=True
    )
    rank = edges[:, 2:].ravel()[first_indices]
    order = np.argsort(rank, kind="stable")
    positions = np.argsort(order)[inverse]
    roots = order[
        union_components(np.arange(len(ids)), positions[::2], positions[1::2])
    ]
    return pa.record_batch({"id": ids[order], "name": ids[roots], "rank": rank[roots]})


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        edges.join(labels.selectExpr("id AS a", "name AS new_a"), "a")
        .join(labels.selectExpr("id AS b", "name AS new_b"), "b")
        .where("new_a != new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
        .distinct()
    )
