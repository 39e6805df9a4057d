"""Nearest-neighbour search by inner product, using greedy traversal of a ``NeighbourGraph``.

Every search returns (query_id, rank, vec_id, score): the nearest rows for each valid query,
excluding rows with the query's own id. Results are ranked nearest first, with ties broken by the
smaller id. Scores are computed in double precision from the original vectors, and shorter vectors
are zero-padded. Duplicate rows count once. If there are fewer candidates than requested, all are
returned, so a query with no candidates produces no rows.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, desc, explode, row_number, xxhash64

from latchlog.functions.sql import to_aliased_columns
from latchlog.llm.arrays import as_lists, lengths_to_bounds, ranges
from latchlog.llm.graph_walk import top_k_indices, to_scaled_float32, greedy_search
from latchlog.llm.neighbour_graph import (
    NeighbourGraph,
    to_adjacency_array,
    to_matrix,
    filter_valid_vectors,
)
from latchlog.llm.tasks import to_arrow_table, build_output_schema, stored
from latchlog.operators.joins import lookup

log = logging.getLogger(__name__)

_RESULTS_SCHEMA = build_output_schema(
    query_id="int64", query_hash="int64", vec_id="int64", score="double"
)
_QUERIES_PER_TASK = 4096
_MAX_WIDENINGS = 6


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    min_recall: float = 0.95,
    probes: int = 16,
    beam_width: int = 64,
    recall_sample_size: int = 200,
) -> DataFrame:
    """Run ``search`` with ``probes`` and ``beam_width`` increased as needed to reach ``min_recall``.

    Recall is measured against a brute-force search on a sample of the queries. If the target is
    never reached, the widest settings are used and a warning is logged.
    """
    queries = filter_valid_vectors(queries).distinct()
    sample = stored(
        queries.orderBy(xxhash64("vec_id"), "embedding").limit(recall_sample_size)
    )
    ground_truth = stored(exact_search(graph, sample, recall_sample_size))
    for attempt in range(_MAX_WIDENINGS + 1):
        search_params = probes * 4**attempt, round(beam_width * 1.5**attempt)
        results = stored(search(graph, sample, *search_params))
        if (recall := compute_recall(results, ground_truth)) >= min_recall:
            break
    level = logging.INFO if recall >= min_recall else logging.WARNING
    log.log(
        level,
        "recall is %.3f with %d cells probed and a beam of %d",
        recall,
        *search_params,
    )
    all_queries_sampled = sample.count() < recall_sample_size
    return results if all_queries_sampled else search(graph, queries, *search_params)


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours present in ``results``, or 1 if there are none to find."""
    num_expected = ground_truth.count()
    return (
        results.join(ground_truth, ["query_id", "vec_id"], "left_semi").count()
        / num_expected
        if num_expected
        else 1
    )


def search(
    graph: NeighbourGraph, queries: DataFrame, probes: int, beam_width: int
) -> DataFrame:
    """Run a greedy graph search on every shard of the ``probes`` cells nearest to each query."""
    centroids = graph.centres
    cell_sizes = graph.cell_sizes
    k = graph.most_results

    @arrow_udf("array<int>")
    def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(
            -to_scaled_float32(to_matrix(embeddings, centroids.shape[1]), axis=1)
            @ centroids.T
        )
        nodes_in_closer_cells = cell_sizes[order].cumsum(axis=1) - cell_sizes[order]
        is_probed = (np.arange(len(centroids)) < probes) | (nodes_in_closer_cells <= k)
        return as_lists(
            order[is_probed].astype(np.int32), lengths_to_bounds(is_probed.sum(axis=1))
        )

    def search_shard(shard: pa.Table, query_table: pa.Table) -> pa.Table:
        if not len(shard) or not len(query_table):
            return to_arrow_table([[]] * len(_RESULTS_SCHEMA), _RESULTS_SCHEMA)
        shard = shard.sort_by("node")
        points, query_vectors = (
            to_matrix(t["embedding"], centroids.shape[1]) for t in (shard, query_table)
        )
        links = to_adjacency_array(shard, len(shard))
        candidates = greedy_search(
            to_scaled_float32(points),
            links,
            to_scaled_float32(query_vectors, axis=1),
            max(beam_width, k + 1),
        )
        return _rerank_candidates(
            shard, points, query_table, query_vectors, candidates, k
        )

    # Split a hot cell's queries into batches, and pair each batch with every shard of the cell.
    query_cells = _prepare_queries(queries).withColumn(
        "cell", explode(find_nearest_cells("embedding"))
    )
    batch_counts = query_cells.groupBy("cell").agg(
        *to_aliased_columns(batches=f"ceil(count(*) / {_QUERIES_PER_TASK})")
    )
    cell_shards = graph.nodes.select("cell", "shard").distinct()
    cell_shards = cell_shards.groupBy("cell").agg(
        *to_aliased_columns(shards="collect_list(shard)")
    )
    cells = stored(batch_counts.join(cell_shards, "cell"))
    replicated_nodes = lookup(graph.nodes, cells, ["cell"], "inner").selectExpr(
        "shard",
        "explode(sequence(0, batches - 1)) AS batch",
        "node",
        "ids",
        "embedding",
        "links",
    )
    routed_queries = lookup(query_cells, cells, ["cell"], "inner").selectExpr(
        "explode(shards) AS shard",
        "pmod(xxhash64(query_id, query_hash), batches) AS batch",
        *_prepare_queries(queries).columns,
    )
    cogrouped = replicated_nodes.groupBy("shard", "batch").cogroup(
        routed_queries.groupBy("shard", "batch")
    )
    return _top_k_per_query(cogrouped.applyInArrow(search_shard, _RESULTS_SCHEMA), k)


def exact_search(
    graph: NeighbourGraph, queries: DataFrame, max_queries: int = 1000
) -> DataFrame:
    """Compare a small set of queries with every vector, one record batch at a time.

    Raises ``ValueError`` if there are more than ``max_queries`` queries.
    """
    query_table = _prepare_queries(queries).limit(max_queries + 1).toArrow()
    if len(query_table) > max_queries:
        raise ValueError(f"an exact search takes at most {max_queries} queries")
    dim = graph.centres.shape[1]
    k = graph.most_results

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_vectors = to_matrix(query_table["embedding"], dim)
        for batch in map(pa.table, batches):
            points = to_matrix(batch["embedding"], dim)
            candidates = top_k_indices(query_vectors @ points.T, 2 * k + 1)
            yield from _rerank_candidates(
                batch, points, query_table, query_vectors, candidates, k
            ).to_batches()

    return _top_k_per_query(
        graph.nodes.select("ids", "embedding").mapInArrow(
            search_batches, _RESULTS_SCHEMA
        ),
        k,
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    columns = to_aliased_columns(query_id="vec_id", query_hash="xxhash64(embedding)")
    return filter_valid_vectors(queries).distinct().select(*columns, "embedding")


def _rerank_candidates(
    shard: pa.Table,
    points: np.ndarray,
    query_table: pa.Table,
    query_vectors: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> pa.Table:
    """Compute exact scores for each query's candidate nodes and keep the top ``k`` rows."""
    scores = np.column_stack(
        [
            (points[node_ids] * query_vectors).cumsum(axis=1)[:, -1]
            for node_ids in candidates.T
        ]
    )
    ids = shard["ids"].combine_chunks().take(candidates.ravel())
    pair_idx = ids.value_parent_indices().to_numpy()
    query_idx = pair_idx // candidates.shape[1]
    vec_id = ids.flatten().to_numpy()
    score = scores.ravel()[pair_idx]
    non_self = np.flatnonzero(vec_id != query_table["query_id"].to_numpy()[query_idx])
    order = non_self[
        np.lexsort((vec_id[non_self], -score[non_self], query_idx[non_self]))
    ]
    top_k = order[ranges(0, np.bincount(query_idx[order])) < k]
    query_columns = (
        query_table.select(["query_id", "query_hash"]).take(query_idx[top_k]).columns
    )
    return to_arrow_table(
        [*query_columns, vec_id[top_k], score[top_k]], _RESULTS_SCHEMA
    )


def _top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = results.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")
