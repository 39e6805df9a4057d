"""A vector index made of NN-descent graphs over shards that each fit in a single task.

Vectors are clustered into cells around centroids fitted on a sample, and oversized cells are
split into multiple shards. The graphs of all shards are refined together by the same Spark joins.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    dense_rank,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm import graph_walk
from latchlog.llm.arrays import (
    as_binaries,
    as_lists,
    lengths_to_bounds,
    from_binaries,
    ranges,
    bounds_to_row_ids,
)
from latchlog.llm.tasks import (
    to_arrow_table,
    build_output_schema,
    num_partitions_for,
    prepare_session,
    stored,
)

_GRAPH_SCHEMA = build_output_schema(
    shard="int64",
    node="int32",
    links="binary",
    via=pa.list_(pa.int32()),
    gained="int32",
)
# Node ids are local to a shard and fit in 16 bits.
_LINK_DTYPE = np.uint16
_MAX_SHARD_SIZE = 50_000
_SAMPLES_PER_CELL = 16
_KMEANS_ITERATIONS = 5


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for building an NN-descent graph.

    Each node keeps ``degree`` neighbours and explores ``fan`` of its links per iteration.
    Iteration stops when the fraction of new neighbours falls below ``settled``. Centroids are
    fitted on at most ``sample_size`` vectors, which also caps the number of cells at
    ``sample_size / 16``.
    """

    degree: int = 24
    fan: int = 20
    settled: float = 0.05
    most_passes: int = 10
    shard_size: int = 8192
    sample_size: int = 20_000
    seed: int = 0


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest-neighbour index.

    ``nodes`` has the columns (cell, shard, node, ids, embedding, links), where ``ids`` holds the
    ids of rows that share the embedding.
    """

    nodes: DataFrame
    centres: np.ndarray
    cell_sizes: np.ndarray
    most_results: int


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid (vec_id, embedding) rows.

    Drops rows with a null id, a null or zero vector, or any null or non-finite component.
    """
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def to_matrix(column: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dim`` components."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(lists), dim)
    matrix = np.zeros((len(lists), max(dim, lengths.max())))
    matrix[bounds_to_row_ids(lengths_to_bounds(lengths)), ranges(0, lengths)] = values
    return matrix[:, :dim]


def to_adjacency_array(shard: pa.Table, num_nodes: int) -> np.ndarray:
    """Decode ``links`` into an array with one row per node. The table must be sorted by node."""
    return from_binaries(shard["links"], _LINK_DTYPE)[0].reshape(num_nodes, -1)


def build_graph(
    vectors: DataFrame, max_results: int, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Index all valid (vec_id, embedding) rows for searches of up to ``max_results`` neighbours.

    NN-descent (Dong, Charikar and Li, 2011) starts from random neighbours. Each iteration
    self-joins the graph to get every node's neighbours of neighbours as candidates, and keeps the
    nearest. Identical vectors are deduplicated into one node, which keeps only the ids that can
    win a tie-break.
    """
    if config.shard_size > _MAX_SHARD_SIZE:
        raise ValueError(f"a shard holds at most {_MAX_SHARD_SIZE} vectors")
    prepare_session(vectors.sparkSession)
    id_rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    top_ranked = (
        filter_valid_vectors(vectors)
        .withColumn("turn", id_rank)
        .filter(col("turn") <= max_results + 1)
    )
    ids_agg = to_aliased_columns(ids="sort_array(collect_set(vec_id))")
    unique_vectors = stored(top_ranked.groupBy("embedding").agg(*ids_agg))
    centroids = _fit_centroids(unique_vectors, config)
    nodes, cell_sizes = _assign_shards(unique_vectors, centroids, config.shard_size)

    points_by_shard = nodes.select("shard", "node", "embedding").groupBy("shard")
    dim = centroids.shape[1]
    graph = points_by_shard.applyInArrow(
        lambda shard: _refine_shard(shard, None, dim, config, 0), _GRAPH_SCHEMA
    )
    graph = stored(graph)
    for iteration in range(1, config.most_passes + 1):
        first_hop = graph.select("shard", "node", explode("via").alias("middle"))
        second_hop = graph.selectExpr("shard", "node AS middle", "links")
        candidates_df = first_hop.join(second_hop, ["shard", "middle"])
        candidates_df = candidates_df.selectExpr(
            "shard", "node", "links", "node = middle AS is_own"
        )
        graph = points_by_shard.cogroup(candidates_df.groupBy("shard")).applyInArrow(
            lambda shard, candidates: _refine_shard(
                shard, candidates, dim, config, iteration
            ),
            _GRAPH_SCHEMA,
        )
        progress = Observation()
        graph = stored(
            graph.observe(
                progress, *to_aliased_columns(gained="coalesce(avg(gained), 0)")
            )
        )
        if (
            not cell_sizes.any()
            or progress.get["gained"] < config.settled * config.degree
        ):
            break
    linked_nodes = nodes.join(graph.select("shard", "node", "links"), ["shard", "node"])
    return NeighbourGraph(linked_nodes, centroids, cell_sizes, max_results)


def _fit_centroids(vectors: DataFrame, config: NNDescentConfig) -> np.ndarray:
    """Fit unit centroids with spherical k-means, roughly one per shard's worth of vectors."""
    num_vectors, dim = vectors.selectExpr(
        "count(*)", "coalesce(max(size(embedding)), 1)"
    ).first()
    num_cells = num_partitions_for(num_vectors, config.shard_size * 3 // 4)
    num_cells = min(
        num_cells, num_partitions_for(config.sample_size, _SAMPLES_PER_CELL)
    )
    if num_cells == 1:
        return np.ones((1, dim), np.float32)
    sample_hash = xxhash64(lit(config.seed), "embedding")
    sample = vectors.filter(
        pmod(sample_hash, lit(num_vectors)) < config.sample_size
    ).orderBy(sample_hash)
    sample = sample.select("embedding").limit(config.sample_size).toArrow()
    points = _l2_normalize(
        graph_walk.to_scaled_float32(to_matrix(sample["embedding"], dim), axis=1)
    )
    centroids = points[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(centroids, (points @ centroids.T).argmax(axis=1), points)
        centroids = _l2_normalize(centroids)
    return centroids


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-30)


def _assign_shards(
    vectors: DataFrame, centroids: np.ndarray, shard_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with ``cell``, ``shard`` and ``node`` added, and the size of each cell."""

    @arrow_udf("int")
    def find_nearest_centroid(embeddings: pa.Array) -> pa.Array:
        points = graph_walk.to_scaled_float32(
            to_matrix(embeddings, centroids.shape[1]), axis=1
        )
        return pa.array((points @ centroids.T).argmax(axis=1), pa.int32())

    vectors = vectors.withColumn("cell", find_nearest_centroid("embedding"))
    cell_sizes = np.zeros(len(centroids), np.int64)
    for cell, size in vectors.groupBy("cell").count().collect():
        cell_sizes[cell] = size
    shards_in_cell = lit(np.maximum(1, -(-cell_sizes // shard_size)))[col("cell")]
    shard = pmod(xxhash64("embedding"), shards_in_cell) * len(centroids) + col("cell")
    node = (
        row_number().over(Window.partitionBy("shard").orderBy("ids", "embedding")) - 1
    )
    return (
        stored(vectors.withColumn("shard", shard).withColumn("node", node)),
        cell_sizes,
    )


def _refine_shard(
    shard: pa.Table,
    candidates: pa.Table | None,
    dim: int,
    config: NNDescentConfig,
    iteration: int,
) -> pa.Table:
    """Run one NN-descent iteration on a shard and return its updated graph.

    For each node, ``via`` lists the nodes whose links are its candidates in the next iteration.
    """
    shard, num_nodes = shard.sort_by("node"), len(shard)
    rng = np.random.default_rng([config.seed, shard["shard"][0].as_py(), iteration])
    points = graph_walk.to_scaled_float32(to_matrix(shard["embedding"], dim))
    if candidates is None:
        candidate_ids = rng.integers(
            num_nodes, size=(num_nodes, config.fan * config.degree), dtype=_LINK_DTYPE
        )
    else:
        candidate_ids = to_adjacency_array(
            candidates.sort_by([("node", "ascending"), ("is_own", "descending")]),
            num_nodes,
        )
    nearest = graph_walk.select_nearest_candidates(points, candidate_ids, config.degree)
    previous_links = candidate_ids[:, None, : 2 * config.degree]
    num_new_neighbours = (
        (nearest[:, :, None].astype(_LINK_DTYPE) != previous_links)
        .all(axis=2)
        .sum(axis=1)
    )

    links = graph_walk.with_reverse_links(nearest, rng)
    next_hops = np.column_stack(
        [np.arange(num_nodes), rng.permuted(links, axis=1)[:, : config.fan]]
    )
    row_bounds = np.arange(num_nodes + 1)
    packed_links = as_binaries(
        links.astype(_LINK_DTYPE).ravel(), row_bounds * links.shape[1]
    )
    columns = [
        shard["shard"],
        shard["node"],
        packed_links,
        as_lists(next_hops.ravel(), row_bounds * next_hops.shape[1]),
    ]
    return to_arrow_table([*columns, num_new_neighbours], _GRAPH_SCHEMA)
