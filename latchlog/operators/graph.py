"""Algorithms on the bipartite graph of users and the IP addresses they signed in from.

Links are distinct (user_id, ip_address) rows. Values propagate between users and addresses via
aggregations and joins, so the users of a high-degree address are never self-joined or collected.
"""

from functools import reduce

from pyspark.sql import DataFrame

from latchlog.functions.sql import to_aliased_columns
from latchlog.operators.joins import lookup
from latchlog.storage.workspace import materialize

_CHECKPOINT_INTERVAL = 2
_LAYERS_PER_CUT = 7


def with_shared_flag(links: DataFrame) -> DataFrame:
    """Add ``is_shared``: whether the link's IP address has more than one user."""
    shared_ips = (
        links.groupBy("ip_address")
        .agg(*to_aliased_columns(is_shared="count(*) > 1"))
        .filter("is_shared")
    )
    return lookup(links, shared_ips, ["ip_address"]).fillna(False, ["is_shared"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the endpoints of edges (a, b).

    Each component is identified by one of its nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node is merged into the lowest-hashing node of a neighbourhood, and
    edges within a merged group are dropped. On average, each iteration removes a constant fraction
    of the nodes regardless of topology, so even a long chain takes a logarithmic number of
    progressively cheaper iterations.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while True:
        mapping = materialize(_contraction_mapping(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = lookup(
                edges, mapping.withColumnRenamed("node", endpoint), [endpoint], "inner"
            )
            edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_normalize_edges(edges))
        if edges.isEmpty():
            break

    def compose_mappings(acc: DataFrame, mapping: DataFrame) -> DataFrame:
        resolved = lookup(mapping, acc.toDF("component", "final"), ["component"])
        return resolved.selectExpr("node", "coalesce(final, component) AS component")

    return reduce(compose_mappings, reversed(mappings))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(*to_aliased_columns(a="least(a, b)", b="greatest(a, b)"))
        .distinct()
    )


def _contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its representative for one contraction iteration.

    The representative is chosen via a neighbour, so all leaves of a hub merge in one iteration.
    """
    rank_template = f"struct(xxhash64({seed}, {{0}}) AS rank, {{0}} AS node)"
    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(*to_aliased_columns(best=f"min({rank_template.format('neighbour')})"))
    )
    representative_cols = to_aliased_columns(
        via="node", component=f"least(best, {rank_template.format('node')}).node"
    )
    first_hops = min_neighbours.selectExpr("node", "best.node AS via")
    return lookup(
        first_hops, min_neighbours.select(*representative_cols), ["via"], "inner"
    ).drop("via")


def multi_source_bfs(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Return (user_id, hops, nearest_source) for users reachable from ``sources`` (user_id).

    Runs a breadth-first search from all sources at once. User and address frontiers alternate,
    and the latest of each is enough to identify unvisited nodes. Both are materialised, so the
    planner knows when they are small enough to broadcast, which avoids shuffling the links. Links
    to visited addresses are pruned after a large frontier, and every few layers regardless.
    """
    links = materialize(with_shared_flag(links).filter("is_shared").drop("is_shared"))
    frontier = materialize(
        sources.selectExpr("user_id", "0 AS hops", "user_id AS nearest_source")
    )
    nearest_agg = to_aliased_columns(nearest_source="min(nearest_source)")
    user_layers = [frontier]
    ip_layers = []
    hops = 0
    link_count = links.count()
    while frontier_size := frontier.count():
        hops += 1
        addresses = (
            lookup(links, frontier, ["user_id"], "inner")
            .groupBy("ip_address")
            .agg(*nearest_agg)
        )
        if ip_layers:
            addresses = addresses.join(ip_layers[-1], "ip_address", "left_anti")
        ip_layers.append(materialize(addresses))
        users = (
            lookup(links, ip_layers[-1], ["ip_address"], "inner")
            .groupBy("user_id")
            .agg(*nearest_agg)
        )
        new_users = users.join(frontier, "user_id", "left_anti")
        frontier = materialize(
            new_users.selectExpr("user_id", f"{hops} AS hops", "nearest_source")
        )
        user_layers.append(frontier)
        if (
            len(ip_layers) == _LAYERS_PER_CUT
            or frontier_size * _LAYERS_PER_CUT > link_count
        ):
            visited_ips = reduce(DataFrame.union, ip_layers)
            links = materialize(lookup(links, visited_ips, ["ip_address"], "left_anti"))
            user_layers = [materialize(reduce(DataFrame.union, user_layers))]
            ip_layers, link_count = [], links.count()
    return reduce(DataFrame.union, user_layers)


def propagate_scores(
    links: DataFrame, scores: DataFrame, num_iterations: int, base_weight: float
) -> DataFrame:
    """Propagate (user_id, base_score) across links and return (user_id, base_score, spread_score).

    Each iteration sets every address to the mean score of its users, then every user to a
    weighted average of their base score and the mean of their addresses. A single-user address
    always has that user's score, so those are only counted and are left out of the joins.
    """
    links = materialize(with_shared_flag(links))
    shared_links = links.filter("is_shared").drop("is_shared")
    degrees = links.groupBy("user_id").agg(
        *to_aliased_columns(addresses="count(*)", unshared="count_if(NOT is_shared)")
    )
    users = materialize(
        degrees.join(scores, "user_id").selectExpr(
            "*", "double(base_score) AS spread_score"
        )
    )
    mean = "(sum(mean) + unshared * spread_score) / addresses"
    weighted_score = to_aliased_columns(
        blended=f"{base_weight}D * base_score + {1 - base_weight}D * {mean}"
    )
    connected_users = users.filter("unshared < addresses")
    for iteration in range(1, num_iterations + 1):
        link_scores = lookup(shared_links, connected_users, ["user_id"], "inner")
        ip_means = link_scores.groupBy("ip_address").agg(
            *to_aliased_columns(mean="avg(spread_score)")
        )
        means_by_user = lookup(link_scores, ip_means, ["ip_address"], "inner").groupBy(
            users.columns
        )
        connected_users = (
            means_by_user.agg(*weighted_score).drop("spread_score").toDF(*users.columns)
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            connected_users = materialize(connected_users)
    return connected_users.union(users.filter("unshared = addresses")).drop(
        "addresses", "unshared"
    )
