"""Edge selection and beam search on a single shard of a nearest-neighbour graph.

Nodes are row indices into ``points``. Similarity is the inner product.
"""

import numpy as np

from latchlog.llm.arrays import ranges

_NODE_BATCH_SIZE = 16
_QUERY_BATCH_SIZE = 64
_STEP_BATCH_SIZE = 4


def to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Convert vectors to float32 for ranking, scaled so that products cannot overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's top ``k`` scores, highest first."""
    k = min(k, scores.shape[1])
    top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(scores, top_k, 1), axis=1), 1
    )


def _sort_and_flag_unique(candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row sorted, along with a mask of each candidate's first occurrence."""
    candidates = np.sort(candidates.astype(np.int32), axis=1)
    return candidates, np.diff(candidates, axis=1, prepend=-1) > 0


def select_nearest_candidates(
    points: np.ndarray, candidate_ids: np.ndarray, degree: int
) -> np.ndarray:
    """Return each node's ``degree`` nearest neighbours among its candidates, nearest first."""
    nearest = np.empty((len(points), degree), np.int32)
    for offset in range(0, len(points), _NODE_BATCH_SIZE):
        nodes = np.arange(offset, min(offset + _NODE_BATCH_SIZE, len(points)))
        candidates, is_first = _sort_and_flag_unique(candidate_ids[nodes])
        scores = (points.take(candidates, axis=0) @ points[nodes, :, None])[..., 0]
        scores[~is_first | (candidates == nodes[:, None])] = -np.inf
        nearest[nodes] = np.take_along_axis(
            candidates, top_k_indices(scores, degree), 1
        )
    return nearest


def with_reverse_links(nearest: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Double each adjacency list with its top-ranked reverse edges, padded with random edges.

    Random edges let a search escape clusters of near duplicates that only link to each other.
    """
    num_nodes, degree = nearest.shape
    source, rank = np.divmod(np.arange(nearest.size), degree)
    target = nearest.ravel()
    one_way = ~(nearest[target] == source[:, None].astype(np.int32)).any(axis=1)
    order = np.flatnonzero(one_way)[
        np.argsort((target * degree + rank)[one_way], kind="stable")
    ]
    slot = ranges(0, np.bincount(target[order], minlength=num_nodes))
    has_slot = slot < degree - 1
    reverse = rng.integers(num_nodes, size=nearest.shape)
    reverse[target[order[has_slot]], slot[has_slot]] = source[order[has_slot]]
    return np.hstack([nearest, reverse])


def greedy_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return ``beam_width`` approximate nearest neighbours for each query, nearest first.

    The search keeps the best nodes seen so far in a beam and expands the best unexpanded ones
    until none remain.
    """
    entry_nodes = np.unique(
        np.linspace(0, len(points) - 1, beam_width).astype(np.int32)
    )
    batches = np.split(
        queries, range(_QUERY_BATCH_SIZE, len(queries), _QUERY_BATCH_SIZE)
    )
    return np.vstack(
        [_beam_search(points, links, batch, entry_nodes) for batch in batches]
    )


def _beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry_nodes: np.ndarray
) -> np.ndarray:
    rows = np.arange(len(queries))[:, None]
    beam = np.tile(entry_nodes, (len(queries), 1))
    scores = queries @ points[entry_nodes].T
    is_open = np.ones(beam.shape, bool)
    is_seen = np.zeros((len(queries), len(points)), bool)
    is_seen[:, entry_nodes] = True
    while is_open.any():
        to_expand = top_k_indices(np.where(is_open, scores, -np.inf), _STEP_BATCH_SIZE)
        is_open[rows, to_expand] = False
        neighbours, is_new = _sort_and_flag_unique(
            links[beam[rows, to_expand]].reshape(len(queries), -1)
        )
        is_new &= ~is_seen[rows, neighbours]
        query = np.nonzero(is_new)[0]
        node = neighbours[is_new]
        is_seen[query, node] = True
        new_scores = np.full(neighbours.shape, -np.inf, np.float32)
        new_scores[is_new] = np.einsum(
            "ij,ij->i", points.take(node, 0), queries.take(query, 0)
        )
        top_k = top_k_indices(
            scores := np.hstack([scores, new_scores]), len(entry_nodes)
        )
        scores = scores[rows, top_k]
        beam = np.hstack([beam, neighbours])[rows, top_k]
        is_open = np.hstack([is_open, is_new])[rows, top_k]
    return beam
