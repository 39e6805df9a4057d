"""Tests that skew-handling operators return exact results and distribute the work for hot keys."""

import datetime as dt
import random
from itertools import combinations, pairwise

import pytest

from latchlog.operators import graph, ordered
from latchlog.operators.incidents import group_into_incidents
from latchlog.operators.joins import lookup
from latchlog.operators.similarity import (
    _lsh_candidates,
    _prefix_filter_candidates,
    _rank_members_by_rarity,
    likely_similar_sets,
    similar_sets,
)
from latchlog.session import overridden
from latchlog.storage.frames import create_small_df
from tests.support import (
    assert_rows,
    parse_utc,
    get_executed_plan,
    group_by,
    collect_rows,
)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_sequential_scan_per_key(spark, spread_out, keys):
    choice = random.Random(1).choice
    rows = [
        (
            choice(["hot"] * 9 + [None] * 5 + list("abcdef")),
            choice([None, 1, 1, 2]),
            n,
            choice([None, n]),
        )
        for n in range(600)
    ]
    expected = []
    for group in group_by(rows, lambda row: row[: len(keys)]).values():
        seen = []
        for row in sorted(group, key=lambda row: (row[1] or 0, -row[2])):
            expected.append(
                (*row, sum(seen), max(seen, default=None), seen[-1] if seen else None)
            )
            seen += [row[3]] if row[3] is not None else []

    result = ordered.running(
        create_small_df(
            spark, rows + rows[:2] * 150, "key string, time int, id int, value int"
        ),
        keys,
        ["time", "-id"],
        drop_copies=True,
        total=ordered.total("value"),
        highest=ordered.running_max("value"),
        previous=ordered.latest("value"),
    )
    assert "_slice" in get_executed_plan(result)
    assert_rows(result, expected)


def test_hot_key_is_split_even_when_all_timestamps_tie(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, -1, id % 999) AS key", "0 AS time", "id"
    )
    sliced = ordered._find_range_boundaries(df, ["key"], ["time", "id"]).slice(df)
    max_slice_size = (
        sliced.groupBy("key", "_slice").count().selectExpr("max(count)").first()[0]
    )
    assert max_slice_size < 150_000


def test_uniform_keys_need_no_range_boundaries(spark):
    df = spark.range(900_000).selectExpr("id % 9999 AS key", "id")
    assert ordered._find_range_boundaries(df, ["key"], ["id"]) is None


def test_lookup_uses_skew_join_even_when_table_is_grouped_by_join_key(spark):
    ids = spark.range(90_000, numPartitions=9)
    df = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS filler")
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
    }
    with overridden(spark, skew_join_conf):
        joined = lookup(df, df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined.selectExpr("max(struct(*))"))


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    chain = random.Random(2).sample(range(2000), 2000)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(5001, 7000)),
        (9000, 9001),
    ]
    materialize_calls = []
    materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: materialize_calls.append(1) or materialize(df)
    )
    result = collect_rows(
        graph.connected_components(create_small_df(spark, edges, "a int, b int"))
    )
    components = group_by(sorted(result), lambda row: row[1]).values()
    assert [[node for node, _ in rows] for rows in components] == [
        list(range(2000)),
        list(range(5000, 7000)),
        [9000, 9001],
    ]
    assert len(materialize_calls) < 20


def test_bfs_has_no_depth_limit_and_breaks_ties_by_smallest_source(spark, monkeypatch):
    monkeypatch.setattr(graph, "_LAYERS_PER_CUT", 3)
    users = [f"user-{n:02d}" for n in range(15)]
    edges = [
        (user, f"link-{n + offset}")
        for n, user in enumerate(users)
        for offset in (0, 1)
    ]
    sources = create_small_df(
        spark, [(users[0],), (users[-1],), ("unlinked",)], "user_id string"
    )
    hops = graph.multi_source_bfs(
        sources, create_small_df(spark, edges, "user_id string, ip_address string")
    )
    expected = [
        (user, *min((n, users[0]), (14 - n, users[-1]))) for n, user in enumerate(users)
    ]
    assert_rows(hops, [*expected, ("unlinked", 0, "unlinked")])


def test_continuous_alerts_open_new_incident_after_each_15_minute_window(spark):
    times = [parse_utc("2026-01-01") + dt.timedelta(minutes=4 * n) for n in range(400)]
    alerts = create_small_df(
        spark,
        [("busy", seq_no, time, 1) for seq_no, time in enumerate(times)],
        "account_number string, seq_no bigint, arrived_at timestamp, alerts int",
    )
    incidents = group_into_incidents(alerts, dt.timedelta(minutes=15))
    assert_rows(incidents, [("busy", times[n], n, n + 3, 4) for n in range(0, 400, 4)])


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similar_sets_match_brute_force_comparison(spark, threshold):
    rng = random.Random(3)
    sets = {
        owner: set(rng.sample(range(14), rng.randint(1, 12))) for owner in range(60)
    }
    all_pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations([owner for owner in sets if len(sets[owner]) >= 3], 2)
    ]
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    result = similar_sets(
        create_small_df(spark, rows, "owner int, member int"), threshold, least_size=3
    )
    assert_rows(result, [pair for pair in all_pairs if pair[3] >= threshold])


def test_prefix_filter_yields_no_candidates_for_member_common_to_all_sets(spark):
    ids = spark.range(50_000)
    memberships = ids.selectExpr(
        "id div 5 AS owner", "if(id % 5 = 0, -1, id) AS member"
    )
    assert _prefix_filter_candidates(
        _rank_members_by_rarity(memberships, least_size=5), threshold=0.5
    ).isEmpty()


def test_lsh_yields_few_candidates_for_low_cardinality_members(spark):
    rng = random.Random(4)
    rows = [
        (owner, member, 20)
        for owner in range(8000)
        for member in rng.sample(range(1000), 20)
    ]
    members = create_small_df(spark, rows, "owner int, member int, size int")
    assert _lsh_candidates(members, threshold=0.5).count() < 5000


def test_deduplicated_identical_sets_are_expanded_to_all_pairs(spark):
    sets = {1: "abcd", 2: "abcd", 3: "abcd", 4: "abcde", 5: "wxyz"}
    rows = [(owner, member) for owner, members in sets.items() for member in members]
    result = likely_similar_sets(
        create_small_df(spark, rows, "owner int, member string"), 0.5
    )
    assert_rows(
        result,
        [(a, b, 4, 0.8 if b == 4 else 1.0) for a, b in combinations(range(1, 5), 2)],
    )
