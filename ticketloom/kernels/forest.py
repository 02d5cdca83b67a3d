"""Connected components and complete-linkage clustering for the rows of a task."""

from __future__ import annotations

import numpy as np

from ticketloom.kernels.batches import ComparisonRanges
from ticketloom.kernels.scans import Links, links_above, neighbour_sums, top_k_links
from ticketloom.kernels.spaces import CompleteLinkageSpace, SimilaritySpace

# Number and bit width of the random hashes per row. Their sums form the signature of a row set.
MARKS, MARK_BITS = 4, 30


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of each node by following parent pointers."""
    while not np.array_equal(grandparent := parent[parent], parent):
        parent = grandparent
    return parent


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components in ``root`` along the edges; return each row's smallest connected row."""
    root = root.copy()
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = find_roots(root)
    return root


class MergeForest:
    """Complete-linkage merge history for rows indexed in ID order.

    A cluster is identified by its first row, the root. When the cluster rooted at ``r`` is merged
    into another, ``parent[r]`` is that cluster, ``similarity[r]`` is the merge height and
    ``size[r]`` is the merged size. For a current root, ``size`` is the size of its cluster.
    """

    def __init__(self, weight: np.ndarray):
        self.parent = np.arange(len(weight))
        self.similarity = np.ones(len(weight))
        self.size = weight.astype(np.int64)

    def merge_along(self, links: Links) -> None:
        """Merge until no two clusters are linked. A pair without a link can never be merged.

        Uses the nearest-neighbour chain algorithm to find mutual nearest neighbours (Muellner
        2011, arXiv:1109.2378). A merged cluster keeps only the neighbours common to both children,
        so the adjacency lists are updated in place.
        """
        num_rows = len(self.parent)
        sources, neighbours = np.append(links.low, links.high), np.append(
            links.high, links.low
        )
        order = np.argsort(sources * num_rows + neighbours)
        offsets = np.searchsorted(sources[order], np.arange(num_rows + 1)).tolist()
        neighbours, link_ids = neighbours[order], order % max(1, len(links.low))
        scores = links.similarity.copy()
        child_scores = np.full(num_rows, -np.inf)

        def merge(root: int, child: int, similarity: float) -> None:
            root_span = slice(*offsets[root : root + 2])
            child_span = slice(*offsets[child : child + 2])
            child_scores[neighbours[child_span]] = scores[link_ids[child_span]]
            scores[link_ids[root_span]] = np.minimum(
                scores[link_ids[root_span]], child_scores[neighbours[root_span]]
            )
            child_scores[neighbours[child_span]] = scores[link_ids[child_span]] = (
                -np.inf
            )
            self.parent[child], self.similarity[child] = root, similarity
            self.size[root] = self.size[child] = self.size[root] + self.size[child]

        for seed in np.unique(links.low).tolist():
            chain = [seed]
            while chain:
                current = chain[-1]
                neighbour_scores = scores[
                    link_ids[offsets[current] : offsets[current + 1]]
                ]
                best = neighbour_scores.argmax()
                nearest = int(neighbours[offsets[current] + best])
                if neighbour_scores[best] == -np.inf:
                    chain.pop()
                elif len(chain) > 1 and nearest == chain[-2]:
                    merge(
                        min(current, nearest),
                        max(current, nearest),
                        neighbour_scores[best],
                    )
                    del chain[max(1, len(chain) - 2) :]
                else:
                    chain.append(nearest)

    def merge_twins(
        self,
        roots: np.ndarray,
        clusters: SimilaritySpace,
        ranges: ComparisonRanges,
        max_similarity: float,
    ) -> bool:
        """Merge clusters with identical closed neighbourhoods and return whether any were merged.

        At the highest remaining similarity, such clusters (true twins in the graph) are linked to
        each other and to exactly the same other clusters. They end up together regardless of
        tie-breaking, so a large group of tied rows needs only one pass. The resulting clusters are
        correct, but their merge history is not.
        """
        signatures = (
            np.random.default_rng(0).integers(2**MARK_BITS, size=(len(roots), MARKS))
            * 1.0
        )
        signatures += neighbour_sums(clusters, ranges, max_similarity, signatures)
        _, first_indices, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        self.size[roots[first_indices]] = np.bincount(group_ids, self.size[roots])
        self.parent[roots] = roots[first_indices[group_ids]]
        return len(first_indices) < len(roots)


def agglomerate(
    space: SimilaritySpace,
    task_ids: np.ndarray,
    weight: np.ndarray,
    threshold: float,
    max_links: int,
    with_tree: bool = True,
) -> tuple[MergeForest, np.ndarray]:
    """Cluster the rows of each task, keeping about ``max_links`` links in memory at a time.

    Also returns each row's component ID: the first row of a set with no links to outside rows. If
    ``with_tree`` is false, only the forest's roots and their sizes are valid.
    """
    forest, component_ids = MergeForest(weight), None
    roots, clusters = np.arange(len(task_ids)), space
    while True:
        blocks = links_above(
            clusters, ComparisonRanges(task_ids[roots]), threshold, roots
        )
        links, cutoff = top_k_links(blocks, max(max_links, 2 * len(roots)))
        if component_ids is None and cutoff:
            component_ids = np.searchsorted(task_ids, task_ids)
        elif component_ids is None:
            component_ids = union_components(roots, links.low, links.high)
        if not cutoff:
            forest.merge_along(links)
            return forest, component_ids
        # Only some of the links tied with the cutoff were retained. Merging along them is correct
        # only once no links with a higher similarity remain.
        if (above_cutoff := links.similarity > cutoff[0]).any():
            forest.merge_along(links.where(above_cutoff))
        elif with_tree or not forest.merge_twins(
            roots, clusters, ComparisonRanges(task_ids[roots]), cutoff[0]
        ):
            forest.merge_along(links)
        roots, cluster_ids = np.unique(find_roots(forest.parent), return_inverse=True)
        clusters = CompleteLinkageSpace(space, cluster_ids)
