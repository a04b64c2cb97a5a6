"""Vamana graph construction (robust pruning) and beam search over one shard's vectors, implemented in NumPy.

Based on Subramanya et al., "DiskANN" (2019). Points are searched and pruned in batches, so each step is a few
vectorized operations. Similarity is the inner product. Pruning uses the maximum squared norm minus the inner product as
its distance, which for vectors of equal norm is half their squared Euclidean distance. The largest norms are clipped
during graph construction, because a single outlier would make all other inner products indistinguishable.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

# Number of points searched and pruned per batch, and number of beam nodes expanded per step.
_BATCH = 256
_EXPANSIONS = 4

# Each beam entry is packed into one integer so that a plain sort puts the nearest first: the negated inner product in
# the upper half, then the node ID, then a one-bit expanded flag. The maximum integer decodes as an expanded NO_NODE.
_EXPANDED = 1
_VACANT = np.iinfo(np.int64).max

# Number of vector components gathered at a time for scoring.
_MAX_GATHERED_VALUES = 2**17

# Fraction of a shard's vectors whose norm is left unclipped during graph construction.
_FULL_NORM_THRESHOLD = 0.98

# Number of queries used to tune the beam width.
_TRIAL_QUERIES = 16


@dataclass(frozen=True)
class GraphSettings:
    """``degree`` is the maximum out-degree. A candidate edge is pruned if a selected neighbour is ``relaxation`` times
    closer to its target. Searches use a beam width of ``build_beam`` or ``search_beam`` and ``entries`` entry points.
    The search beam is doubled until it reaches the target ``recall`` on a small sample of the queries.
    """

    degree: int = 32
    relaxation: float = 1.2
    build_beam: int = 48
    search_beam: int = 64
    entries: int = 32
    seed: int = 0
    recall: float = 0.98


def to_single_precision(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors globally, or individually along ``axis``, to fit float32. Neighbour rankings are unaffected."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def search_widely(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    wanted: int,
    settings: GraphSettings,
) -> np.ndarray:
    """Run :func:`beam_search` with a beam wide enough to reach the target recall on the top ``wanted`` neighbours."""
    points = to_single_precision(vectors)
    queries = to_single_precision(queries, axis=1)
    beam = max(settings.search_beam, wanted)
    entries = max(settings.entries, wanted)
    wanted = min(wanted, len(points))
    sample = queries[:_TRIAL_QUERIES]
    rest = queries[_TRIAL_QUERIES:]
    similarities = sample @ points.T
    is_top_k = similarities >= np.partition(similarities, -wanted, axis=1)[:, [-wanted]]
    while True:
        results = beam_search(points, edges, sample, beam, entries)
        hits = (
            np.take_along_axis(is_top_k, results, axis=1) & (results != NO_NODE)
        ).sum(axis=1)
        if (
            beam >= len(points)
            or np.minimum(hits, wanted).mean() >= settings.recall * wanted
        ):
            return (
                np.concatenate(
                    [results, beam_search(points, edges, rest, beam, entries)]
                )
                if len(rest)
                else results
            )
        beam, entries = 2 * beam, 2 * entries


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int, entries: int
) -> np.ndarray:
    """Return the nodes in each query's final beam, best first, padded with ``NO_NODE``.

    The search starts from the first ``entries`` nodes and expands the best nodes in the beam until all are expanded.
    """
    results = [
        _search(points, edges, queries[start : start + _BATCH], beam, entries)[0]
        for start in range(0, len(queries), _BATCH)
    ]
    return np.concatenate(results)


def _search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int, entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam and the nodes expanded during its search."""
    n_queries, n_points = len(queries), len(points)
    final_beams = np.full((n_queries, beam), _VACANT)
    # NO_NODE indexes the extra last column, so it always counts as seen.
    seen = np.zeros((n_queries, n_points + 1), bool)
    seen[:, NO_NODE] = True
    rows = np.arange(n_queries)
    beams = final_beams
    seen = seen.ravel()
    path = []
    candidate_groups = [
        np.tile(np.arange(min(entries, n_points), dtype=np.int32), (n_queries, 1))
    ]
    while len(rows):
        unseen = []
        for group in candidate_groups:
            flat_indices = rows[:, None] * (n_points + 1) + group
            unseen.append(group | -seen.take(flat_indices).view(np.int8))
            seen[flat_indices] = True
        beams = np.concatenate(
            [
                beams,
                _score_candidates(
                    points, queries[rows], np.concatenate(unseen, axis=1)
                ),
            ],
            axis=1,
        )
        beams = np.sort(beams, axis=1)[:, :beam]
        beam_rows = np.arange(len(rows))
        is_unexpanded = beams & _EXPANDED == 0
        expanded = np.empty((len(rows), _EXPANSIONS), np.int32)
        for slot in range(_EXPANSIONS):
            best = beam_rows, is_unexpanded.argmax(axis=1)
            expanded[:, slot] = np.where(
                is_unexpanded[best], _decode_node_ids(beams[best]), NO_NODE
            )
            is_unexpanded[best] = False
            beams[best] |= _EXPANDED
        path.append(np.full((n_queries, _EXPANSIONS), NO_NODE, np.int32))
        path[-1][rows] = expanded
        is_active = expanded[:, 0] != NO_NODE
        final_beams[rows[~is_active]] = beams[~is_active]
        rows, beams, expanded = rows[is_active], beams[is_active], expanded[is_active]
        candidate_groups = [
            np.where(node[:, None] == NO_NODE, NO_NODE, edges[node])
            for node in expanded.T
        ]
    return _decode_node_ids(final_beams), np.concatenate(path, axis=1)


def _score_candidates(
    points: np.ndarray, queries: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Score each query's row of ``candidates`` and return them as packed beam entries, in no particular order."""
    candidates = np.sort(candidates, axis=1)[:, ::-1]
    n_candidates = np.count_nonzero(candidates != NO_NODE, axis=1)
    candidates = candidates[:, : n_candidates.max()]
    costs = np.zeros(candidates.shape, np.float32)
    # Batch queries with similar candidate counts, keeping batches small enough for their vectors to stay in cache.
    order = np.argsort(n_candidates)
    batch_size = 1 + _MAX_GATHERED_VALUES // max(
        1, candidates.shape[1] * points.shape[1]
    )
    for start in range(0, len(order), batch_size):
        batch = order[start : start + batch_size]
        width = n_candidates[batch[-1]]
        costs[batch, :width] = np.matmul(
            points.take(candidates[batch, :width], axis=0), -queries[batch, :, None]
        )[..., 0]
    # Floats sort in the same order as their bit patterns, except that negative values are reversed.
    bits = costs.view(np.int32)
    sort_keys = (bits ^ (bits >> 31 & np.iinfo(np.int32).max)).astype(np.int64)
    return np.where(candidates == NO_NODE, _VACANT, sort_keys << 32 | candidates << 1)


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select the out-edges of each of ``nodes`` from its row of ``candidates``. Point norms must not exceed 1.

    Candidates are selected nearest first, skipping any that is closer to a selected neighbour than to the node itself.
    A second pass fills the remaining slots using the relaxed test, so short edges never displace diverse ones.
    """
    rows = np.arange(len(nodes))[:, None]
    candidates = np.sort(candidates, axis=1)
    invalid = (candidates == NO_NODE) | (candidates == nodes[:, None])
    invalid[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
    vectors = points.take(candidates, axis=0)
    distances = np.where(
        invalid, np.inf, 1 - np.matmul(vectors, points[nodes, :, None])[..., 0]
    )
    order = np.argsort(distances, axis=1)[:, : max(1, (~invalid).sum(axis=1).max())]
    candidates, vectors, distances, valid = (
        array[rows, order] for array in (candidates, vectors, distances, ~invalid)
    )
    pairwise_distances = 1 - vectors @ vectors.transpose(0, 2, 1)

    selected = np.zeros_like(valid)
    free_slots = np.full(len(nodes), settings.degree)
    for relaxation in (1.0, settings.relaxation):
        dist_to_selected = np.full(distances.shape, np.inf, np.float32)
        for rank in range(distances.shape[1]):
            diverse = dist_to_selected[:, rank] * relaxation**2 > distances[:, rank]
            accepted = valid[:, rank] & ~selected[:, rank] & diverse & (free_slots > 0)
            selected[:, rank] |= accepted
            free_slots -= accepted
            np.minimum(
                dist_to_selected,
                pairwise_distances[:, rank],
                out=dist_to_selected,
                where=selected[:, rank, None],
            )
    edges = np.full((len(nodes), settings.degree), NO_NODE, np.int32)
    row, rank = np.nonzero(selected)
    edges[row, selected.cumsum(axis=1)[row, rank] - 1] = candidates[row, rank]
    return edges


def get_insertion_order(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Return a random order, with half the entry points reserved for the largest norms, which match many queries."""
    largest = np.argsort(
        -np.linalg.norm(to_single_precision(vectors), axis=1), kind="stable"
    )[: settings.entries // 2]
    shuffled = np.random.default_rng(settings.seed).permutation(len(vectors))
    return np.concatenate([largest, shuffled[~np.isin(shuffled, largest)]])


def build_graph(vectors: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Return an adjacency list for each vector, padded to ``degree`` nodes with ``NO_NODE``.

    ``vectors`` must be distinct and ordered by :func:`get_insertion_order`. Points are inserted in batches of
    increasing size. A search of the current graph finds each point's candidate neighbours, pruning selects among them,
    and reverse edges are added. A node may accumulate up to twice ``degree`` edges before it is pruned again.
    """
    n_points, degree = len(vectors), settings.degree
    scaled = vectors / np.abs(vectors).max()
    norms = np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )
    points = (
        scaled
        / np.maximum(norms, np.quantile(norms, _FULL_NORM_THRESHOLD, method="lower"))
    ).astype(np.float32)
    edges = np.full((n_points, 2 * degree), NO_NODE, np.int32)

    def prune(nodes: np.ndarray, candidates: np.ndarray) -> None:
        for start in range(0, len(nodes), _BATCH):
            chunk = slice(start, start + _BATCH)
            edges[nodes[chunk], :degree] = robust_prune(
                points, nodes[chunk], candidates[chunk], settings
            )
        edges[nodes, degree:] = NO_NODE

    n_inserted = 1
    while n_inserted < n_points:
        batch = np.arange(
            n_inserted, min(n_points, n_inserted + min(_BATCH, n_inserted // 4 + 1))
        )
        _, expanded = _search(
            points[:n_inserted],
            edges,
            points[batch],
            settings.build_beam,
            settings.entries,
        )
        prune(batch, expanded)
        n_inserted += len(batch)
        sources = np.repeat(batch, degree)
        targets = edges[batch, :degree].ravel()
        _add_reverse_edges(
            edges, sources[targets != NO_NODE], targets[targets != NO_NODE], prune
        )
    overfull_nodes = np.flatnonzero(edges[:, degree] != NO_NODE)
    prune(overfull_nodes, edges[overfull_nodes])
    return edges[:, :degree]


def _add_reverse_edges(
    edges: np.ndarray, sources: np.ndarray, targets: np.ndarray, prune
) -> None:
    """Add an edge from each target to its source, pruning targets whose adjacency list would overflow."""
    capacity = edges.shape[1]
    while len(targets):
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        nodes, first_indices, inverse = np.unique(
            targets, return_index=True, return_inverse=True
        )
        slots = (
            (edges[nodes] != NO_NODE).sum(axis=1)[inverse]
            + np.arange(len(targets))
            - first_indices[inverse]
        )
        fits = slots < capacity
        edges[targets[fits], slots[fits]] = sources[fits]
        sources, targets = sources[~fits], targets[~fits]
        full_nodes = np.unique(targets)
        prune(full_nodes, edges[full_nodes])
