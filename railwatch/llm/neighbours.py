"""Approximate nearest neighbour search by inner product, with one graph per shard (:mod:`railwatch.llm.vamana`).

Vectors are assigned to the cell of their nearest centroid (:mod:`railwatch.llm.routing`). Large cells are
hash-partitioned by id into several shards, so dense clusters and duplicate vectors cannot skew a shard. Each query
probes only its top cells, and the probe count is calibrated by an exact search on a sample of queries. Clustered data
needs only a few probes at any scale; unstructured data needs most cells, which no index can avoid.

Each cell's queries are partitioned into blocks. One task searches one shard for one block, and the top results are
merged per query. Cells are probed best first in rounds of increasing size, and a shard returns only candidates that
could displace a neighbour from an earlier round. Candidates per query therefore scale with rounds rather than cells.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railwatch.llm import routing, vamana
from railwatch.llm.routing import Router
from railwatch.llm.staging import Scratch, broadcast_if_small, deduplicate_by_key
from railwatch.llm.vamana import NO_NODE, GraphSettings

SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096

# Fallback cell for vectors that are too few to partition or do not have the most common dimensionality.
_UNPARTITIONED_CELL = -1

# Factor by which each search round multiplies the total number of cells probed per query.
_WAVE_GROWTH = 8

_CELL_KEYS = ["dimensions", "cell"]
_SUMMARY_TYPE = pa.struct(
    {
        "centre": pa.list_(pa.float32()),
        "size": "int64",
        "along": "double",
        "across": "double",
    }
)
_NODE_SCHEMA = (
    "dimensions int, cell int, shard long, node int, vec_ids array<long>, vector array<double>, edges array<int>,"
    " summary struct<centre: array<float>, size: long, along: double, across: double>"
)

# Maps (shard vectors, shard edges, query block, number of nodes requested) to candidate nodes per query.
CandidateGenerator = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class CellSettings:
    """Settings for centroid fitting and query routing.

    Centroids are fitted on a sample with about ``sample_values`` vector components in total and require
    ``sample_per_cell`` vectors each. This bounds the number of cells and the size of the centroids sent to tasks.

    The number of cells to probe is calibrated to reach ``recall`` on a sample of about ``trial_queries`` queries.
    """

    sample_values: int = 2**23
    sample_per_cell: int = 32
    trial_queries: int = 256
    recall: float = 0.97


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (``embedding`` cast to double precision) for valid rows.

    Drops rows with a null id and vectors that are null, empty, all zero, or contain a null or non-finite component.
    Valid rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """
    vectors = df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_key(
        vectors.filter(is_finite & F.exists("vector", lambda value: value != 0)),
        "vec_id",
        "vector",
    )


def _arrow_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pa.chunked_array(column)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(column), -1)
    )


def _matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _sample_vectors(vectors: DataFrame, wanted: int) -> DataFrame:
    """Sample about ``wanted`` vectors by id hash, or return all of them if there are at most ``wanted``."""
    return vectors.filter(
        F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(max(1, vectors.count())))
        < wanted
    )


def _with_cells(
    vectors: DataFrame,
    dimensions: int,
    assign_fn: Callable[[np.ndarray], list[np.ndarray]],
) -> DataFrame:
    """Add ``cells``, using ``assign_fn`` for vectors matching ``dimensions`` and the unpartitioned cell otherwise."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = pa.array(
                assign_fn(_arrow_to_matrix(batch["vector"])), pa.list_(pa.int32())
            )
            yield batch.append_column("cells", cells)

    matches_dims = F.size("vector") == dimensions
    assigned = vectors.filter(matches_dims).mapInArrow(
        assign_batches, "vec_id long, vector array<double>, cells array<int>"
    )
    return _with_unpartitioned_cell(vectors.filter(~matches_dims)).union(assigned)


def _with_unpartitioned_cell(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("cells", F.lit([_UNPARTITIONED_CELL]))


def _explode_cells(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("cell", F.explode("cells")).drop("cells")


def _split_cells(
    assigned: DataFrame, rows_per_part: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each cell into parts of about ``rows_per_part`` vectors. Also return ``n_parts`` per cell."""
    with_dims = assigned.withColumn("dimensions", F.size("vector"))
    part_counts = with_dims.groupBy(_CELL_KEYS).agg(
        F.ceil(F.count("*") / rows_per_part).alias("n_parts")
    )
    part_counts = broadcast_if_small(scratch.store(part_counts))
    part = F.pmod(F.xxhash64("vec_id"), F.col("n_parts"))
    return (
        with_dims.join(part_counts, _CELL_KEYS)
        .withColumn("part", part)
        .drop("n_parts"),
        part_counts,
    )


def _n_tasks(counts: DataFrame, n_groups: Column) -> int:
    """Return a task count of about two per group, since AQE would coalesce groups that are small but expensive."""
    return min(2**20, 2 * (counts.agg(F.sum(n_groups)).first()[0] or 0) + 1)


def _fit_centroids(
    vectors: DataFrame, shard_vectors: int, cells: CellSettings, seed: int
) -> np.ndarray | None:
    """Fit two centroids per full shard, so that most cells fit in one shard even when their sizes are skewed.

    Return None if all vectors of the most common dimensionality fit in a single shard.
    """
    modal_dim = (
        vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if modal_dim is None or modal_dim["count"] <= shard_vectors:
        return None
    n_cells = math.ceil(2 * modal_dim["count"] / shard_vectors)
    sample_size = max(cells.sample_per_cell, cells.sample_values // modal_dim["size"])
    sample = _arrow_to_matrix(
        _sample_vectors(
            vectors.filter(F.size("vector") == modal_dim["size"]), sample_size
        ).toArrow()["vector"]
    )
    return routing.fit_centroids(
        sample, min(n_cells, math.ceil(len(sample) / cells.sample_per_cell)), seed
    )


def build_index(
    df: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_vectors: int = SHARD_VECTORS,
    cells: CellSettings = CellSettings(),
) -> DataFrame:
    """Index the vectors that pass :func:`filter_valid_vectors` and return the materialised graph nodes of all shards.

    Duplicate vectors in a shard share one node with several ``vec_ids``. Each shard's first node holds a ``summary``
    for routing. The index is a plain table that can be written anywhere. Empty input produces an empty index.
    """
    vectors = filter_valid_vectors(df)
    centroids = _fit_centroids(vectors, shard_vectors, cells, settings.seed)

    def assign_cell(batch: np.ndarray) -> list[np.ndarray]:
        return list(
            routing.nearest_centroids(routing.l2_normalise(batch), centroids)[:, None]
        )

    def index_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        nodes = _build_shard_graph(shard.sort_by("vec_id"), settings)
        cell = key[1].as_py()
        summary = (
            {}
            if cell == _UNPARTITIONED_CELL
            else _summarise_vectors(_arrow_to_matrix(shard["vector"]), centroids[cell])
        )
        key_columns = {
            name: pa.repeat(value, len(nodes["node"]))
            for name, value in zip([*_CELL_KEYS, "shard"], key, strict=True)
        }
        summaries = pa.array(
            [summary, *[None] * (len(nodes["node"]) - 1)], _SUMMARY_TYPE
        )
        return pa.table({**key_columns, **nodes, "summary": summaries})

    with Scratch(df.sparkSession, "vector-index") as scratch:
        assigned = (
            _with_unpartitioned_cell(vectors)
            if centroids is None
            else _with_cells(vectors, centroids.shape[1], assign_cell)
        )
        partitioned, part_counts = _split_cells(
            _explode_cells(assigned), shard_vectors, scratch
        )
        shards = partitioned.repartition(
            _n_tasks(part_counts, F.col("n_parts")), *_CELL_KEYS, "part"
        ).groupBy(*_CELL_KEYS, "part")
        return scratch.keep(shards.applyInArrow(index_shard, _NODE_SCHEMA))


def _build_shard_graph(shard: pa.Table, settings: GraphSettings) -> dict[str, pa.Array]:
    vectors, row_to_node = np.unique(
        _arrow_to_matrix(shard["vector"]), axis=0, return_inverse=True
    )
    order = vamana.get_insertion_order(vectors, settings)
    row_to_node = np.argsort(order)[row_to_node]
    offsets = np.append(0, np.cumsum(np.bincount(row_to_node))).astype(np.int32)
    return {
        "node": pa.array(np.arange(len(vectors), dtype=np.int32)),
        "vec_ids": pa.ListArray.from_arrays(
            offsets, shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
        ),
        "vector": _matrix_to_arrow(vectors[order]),
        "edges": _matrix_to_arrow(vamana.build_graph(vectors[order], settings)),
    }


def _summarise_vectors(vectors: np.ndarray, centroid: np.ndarray) -> dict:
    projections = vectors @ centroid
    max_residual = np.linalg.norm(
        vectors - np.outer(projections, centroid), axis=1
    ).max()
    return {
        "centre": centroid,
        "size": len(vectors),
        "along": np.sort(projections).mean(),
        "across": max_residual,
    }


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
    block_queries: int = BLOCK_QUERIES,
    cells: CellSettings = CellSettings(),
) -> DataFrame:
    """Materialise each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The query's own id is excluded. Ranks are 1-based, ties are broken by ascending id, and ``score`` is the
    double-precision inner product of the original vectors. ``queries`` needs ``vec_id`` and ``embedding`` and is
    filtered by :func:`filter_valid_vectors`. A query matches only vectors of the same dimensionality, and returns all
    of them if there are fewer than ``k``. Empty input returns no rows.
    """
    candidate_fn = partial(vamana.search_widely, settings=settings)
    with Scratch(index.sparkSession, "vector-search") as scratch:

        def probe_cells(query_df: DataFrame, start: int, end: int) -> DataFrame:
            assigned = _explode_cells(
                query_df.withColumn("cells", F.slice("cells", start + 1, end - start))
            )
            return _search_shards(
                index, assigned, k, block_queries, candidate_fn, scratch
            )

        routed = scratch.store(_assign_query_cells(index, queries, k, cells))
        top_k, n_probed = (
            _rank_top_k(probe_cells(_with_unbounded_floor(routed), 0, 1), k),
            1,
        )
        max_probes = routed.agg(F.max(F.size("cells"))).first()[0] or 0
        while n_probed < max_probes:
            top_k = scratch.store(top_k)
            min_scores = (
                top_k.filter(F.col("rank") == k)
                .select("query_id", "score")
                .toDF("vec_id", "floor")
            )
            query_df = routed.join(min_scores, "vec_id", "left").fillna(
                {"floor": -math.inf}
            )
            top_k = _rank_top_k(
                probe_cells(query_df, n_probed, n_probed * _WAVE_GROWTH).unionByName(
                    top_k.drop("rank")
                ),
                k,
            )
            n_probed *= _WAVE_GROWTH
        return scratch.keep(top_k.drop("cell"))


def exact_search(
    index: DataFrame, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
) -> DataFrame:
    """Run a brute-force equivalent of :func:`search`, as ground truth for :func:`recall` on a sample of queries."""
    with Scratch(index.sparkSession, "vector-search") as scratch:
        return scratch.keep(
            _exact_top_k(
                index, filter_valid_vectors(queries), k, block_queries, scratch
            ).drop("cell")
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    joined = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("found")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(
        F.coalesce(F.try_divide(F.count("found"), F.count("*")), F.lit(1.0))
    ).first()[0]


def route_queries(
    index: DataFrame, queries: DataFrame, k: int, cells: CellSettings = CellSettings()
) -> DataFrame:
    """Return each valid query's ``vec_id`` and ``vector``, with one row per ``cell`` that a top-``k`` search probes."""
    return _explode_cells(_assign_query_cells(index, queries, k, cells))


def _assign_query_cells(
    index: DataFrame, queries: DataFrame, k: int, cells: CellSettings
) -> DataFrame:
    """Assign each valid query the ``cells`` to probe, best first."""
    query_df = filter_valid_vectors(queries)
    router = _load_router(index)
    if router is None:
        return _with_unpartitioned_cell(query_df)
    with Scratch(index.sparkSession, "routing-trial") as scratch:
        sample = scratch.store(
            _sample_vectors(
                query_df.filter(F.size("vector") == router.dimensions),
                cells.trial_queries,
            )
        )
        ground_truth = _exact_top_k(index, sample, k, cells.trial_queries, scratch)
        true_cells = ground_truth.groupBy(F.col("query_id").alias("vec_id")).agg(
            F.collect_list("cell").alias("homes")
        )
        calibration = sample.join(true_cells, "vec_id").toArrow()
    probe_ranks = [0]
    if len(calibration):
        probe_orders = router.visits(
            _arrow_to_matrix(calibration["vector"]), len(router.cells)
        )
        orders_and_cells = zip(
            probe_orders, calibration["homes"].to_pylist(), strict=True
        )
        probe_ranks = [
            np.flatnonzero(order == cell)[0]
            for order, cell_ids in orders_and_cells
            for cell in cell_ids
        ]
    n_cells = 1 + int(np.quantile(probe_ranks, cells.recall, method="higher"))
    return _with_cells(
        query_df,
        router.dimensions,
        partial(router.visits, n_cells=n_cells, n_vectors=k + 1),
    )


def _load_router(index: DataFrame) -> Router | None:
    shards = index.filter(
        (F.col("node") == 0) & (F.col("cell") != _UNPARTITIONED_CELL)
    ).select(*_CELL_KEYS, "summary.*")
    summaries = shards.groupBy(_CELL_KEYS).agg(
        F.first("centre"), F.sum("size"), F.max("along"), F.max("across")
    )
    dimensions, cell_ids, centroids, *stats = (
        summaries.toArrow().sort_by("cell").columns
    )
    if not len(cell_ids):
        return None
    return Router(
        dimensions[0].as_py(),
        cell_ids.to_numpy(),
        _arrow_to_matrix(centroids),
        *(stat.to_numpy() for stat in stats)
    )


def _exact_top_k(
    index: DataFrame, query_df: DataFrame, k: int, block_queries: int, scratch: Scratch
) -> DataFrame:
    all_cells = broadcast_if_small(scratch.store(index.select(*_CELL_KEYS).distinct()))
    assigned = (
        _with_unbounded_floor(query_df)
        .join(all_cells, F.size("vector") == F.col("dimensions"))
        .drop("dimensions")
    )
    return _rank_top_k(
        _search_shards(index, assigned, k, block_queries, _score_all, scratch), k
    )


def _with_unbounded_floor(query_df: DataFrame) -> DataFrame:
    return query_df.withColumn("floor", F.lit(-math.inf))


def _score_all(
    vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, wanted: int
) -> np.ndarray:
    return np.array([np.argsort(-(vectors @ query))[: 2 * wanted] for query in queries])


def _search_shards(
    index: DataFrame,
    assigned: DataFrame,
    k: int,
    block_queries: int,
    candidate_fn: CandidateGenerator,
    scratch: Scratch,
) -> DataFrame:
    """Return each query's top ``k`` from every shard of its ``cell``, dropping scores below its ``floor``."""
    query_df, block_counts = _split_cells(assigned, block_queries, scratch)
    shard_counts = index.groupBy(_CELL_KEYS).agg((F.max("shard") + 1).alias("n_shards"))
    grid = broadcast_if_small(
        scratch.store(shard_counts.join(block_counts, _CELL_KEYS))
    )

    def explode_range(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    def search_shard(
        key: tuple[pa.Scalar, ...], nodes: pa.Table, block: pa.Table
    ) -> pa.Table:
        """Rerank the candidate nodes by exact score and keep the top ``k`` per query."""
        nodes = nodes.sort_by("node")
        block = block.sort_by("vec_id")
        results = []
        query_ids = block["vec_id"].to_pylist() if len(nodes) else []
        if query_ids:
            vectors = _arrow_to_matrix(nodes["vector"])
            query_vectors = _arrow_to_matrix(block["vector"])
            ids = nodes["vec_ids"].to_pylist()
            beams = candidate_fn(
                vectors, _arrow_to_matrix(nodes["edges"]), query_vectors, k + 1
            )
            for query_id, query, min_score, beam in zip(
                query_ids, query_vectors, block["floor"].to_pylist(), beams, strict=True
            ):
                beam = beam[beam != NO_NODE]
                scores = (vectors[beam] * query).sum(axis=1)
                top_mask = scores >= max(np.sort(scores)[-(k + 1) :][0], min_score)
                candidates = zip(
                    (-scores[top_mask]).tolist(), beam[top_mask].tolist(), strict=True
                )
                pairs = [
                    (neg_score, vec_id)
                    for neg_score, node in candidates
                    for vec_id in ids[node]
                    if vec_id != query_id
                ]
                results.append(
                    [(vec_id, -neg_score) for neg_score, vec_id in sorted(pairs)[:k]]
                )
        top_k = pa.array(
            results, pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.float64()}))
        )
        columns = [
            pa.array(query_ids, pa.int64()),
            pa.repeat(key[1], len(top_k)),
            top_k,
        ]
        return pa.table(columns, names=["query_id", "cell", "best"])

    group_keys = [*_CELL_KEYS, "shard", "part"]
    n_tasks = _n_tasks(grid, F.col("n_shards") * F.col("n_parts"))
    nodes = index.drop("summary").withColumn("vec_ids", F.slice("vec_ids", 1, k + 1))
    nodes = nodes.join(grid, _CELL_KEYS).select(
        *nodes.columns, explode_range("n_parts").alias("part")
    )
    query_df = query_df.join(grid, _CELL_KEYS).select(
        *query_df.columns, explode_range("n_shards").alias("shard")
    )
    cogrouped = (
        nodes.repartition(n_tasks, *group_keys)
        .groupBy(*group_keys)
        .cogroup(query_df.repartition(n_tasks, *group_keys).groupBy(*group_keys))
    )
    results = cogrouped.applyInArrow(
        search_shard,
        "query_id long, cell int, best array<struct<vec_id: long, score: double>>",
    )
    return results.select("query_id", "cell", F.inline("best"))


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return candidates.select("query_id", rank, "vec_id", "score", "cell").filter(
        F.col("rank") <= k
    )
