"""Tests for the recall and score accuracy of graph-based nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from latchlog.llm import neighbours
from latchlog.llm.neighbour_graph import NNDescentConfig, build_graph
from tests.support import assert_rows, collect_rows


def create_vectors_df(spark, rows):
    schema = pa.schema(dict(vec_id=pa.int64(), embedding=pa.list_(pa.float64())))
    table = pa.table([list(column) for column in zip(*rows)], schema=schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "0 AS shard", "0 AS node", "0 AS score"
    )


def find_exact_neighbours(points, query_ids, k):
    for query_id in query_ids:
        scores = (points * points[query_id]).sum(axis=1)
        ranked_ids = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def test_recall_across_shards_with_clustered_and_unnormalized_vectors(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(4500, 16)) * rng.uniform(0.5, 1.5, (4500, 1))
    points[::3] = points[0]
    points[1:2700:3] = points[1] + 0.01 * rng.normal(size=(900, 16))
    vectors_df = create_vectors_df(spark, list(enumerate(points.tolist())))
    graph = build_graph(
        vectors_df, 10, NNDescentConfig(degree=10, fan=8, shard_size=800)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = list(find_exact_neighbours(points, range(0, 4500, 20), 10))

    assert_rows(neighbours.exact_search(graph, queries_df), expected)
    assert graph.nodes.groupBy("shard").count().filter("count > 1000").isEmpty()
    actual = collect_rows(neighbours.nearest_neighbours(graph, queries_df, probes=1))
    assert len(actual) == len(expected)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.93 * len(expected)
    assert all(
        score == pytest.approx(points[query_id] @ points[vec_id])
        for query_id, _, vec_id, score in actual
    )


def test_small_graph_returns_all_neighbours_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 5.0]),
        (7, [2.0, 5.0]),
        (3, [2.0, -1.0]),
        (4, [-1e30]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [9.0, 9.0])]
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = neighbours.nearest_neighbours(build_graph(vectors_df, 20), queries_df)
    expected = [(0, 1, 3, 2.0), (0, 2, 7, 2.0), (0, 3, 4, -1e30)]
    assert_rows(
        result_df, expected, "query_id bigint, rank int, vec_id bigint, score double"
    )
