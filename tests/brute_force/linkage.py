"""Naive reference implementations of cosine similarity and complete-linkage clustering."""

import numpy as np


def cosine_similarities(left, right=None):
    """Return the cosine similarity matrix of two vector lists, computing each pair independently."""
    a = np.array(left, dtype=np.float32).astype(np.float64)
    b = a if right is None else np.array(right, dtype=np.float32).astype(np.float64)
    a, b = (m / np.sqrt((m * m).sum(axis=1))[:, None] for m in (a, b))
    return np.round(np.einsum("id,jd->ij", a, b), 12)


def compute_merges(ids, similarity, threshold):
    """Return ``(target_id, source_id, similarity, size)`` per merge. ``ids`` must be ascending."""
    scores = np.array(similarity, dtype=float)
    np.fill_diagonal(scores, -np.inf)
    sizes, merges = [1] * len(ids), []
    while scores.size and scores.max() > threshold:
        a, b = divmod(int(scores.argmax()), len(ids))
        sizes[a] += sizes[b]
        merges.append((ids[a], ids[b], float(scores[a, b]), sizes[a]))
        scores[a] = scores[:, a] = np.minimum(scores[a], scores[b])
        scores[b] = scores[:, b] = -np.inf
    return merges


def components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    members = {i: {i} for i in ids}
    for a, b, *_ in edges:
        if members[a] is not members[b]:
            members[a] |= members[b]
            for i in members[b]:
                members[i] = members[a]
    return {i: min(component) for i, component in members.items()}


def labels(ids, similarity, threshold):
    """Map each ID to its complete-linkage cluster label."""
    return components(ids, compute_merges(ids, similarity, threshold))
