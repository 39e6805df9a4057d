"""Graph reports on the relationships between users and IP addresses."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.operators import graph
from latchlog.operators.events import fraud_labels, has_status, score_events
from latchlog.operators.joins import lookup
from latchlog.operators.similarity import likely_similar_sets, similar_sets
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

# DuckDB reference query for the exact result that ``approx_similar_attackers`` approximates.
ALL_SIMILAR_ATTACKERS_SQL = """
WITH targets AS (
    SELECT *, count(*) OVER (PARTITION BY ip_address) AS size
    FROM (
        SELECT DISTINCT ip_address, user_id
        FROM auth_events
        WHERE upper(auth_status) = 'FAILED' AND user_id <> '' AND ip_address <> ''
    )
    QUALIFY size >= 5
)
SELECT a.ip_address AS address_a, b.ip_address AS address_b,
    count(*) AS shared_users,
    count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM targets a
JOIN targets b ON a.user_id = b.user_id AND a.ip_address < b.ip_address
GROUP BY ALL
HAVING similarity >= 0.5
"""


def _user_ip_links(events: DataFrame, status: str = "SUCCESS") -> DataFrame:
    matching_events = events.filter(
        f"user_id != '' AND ip_address != '' AND {has_status(status)}"
    )
    return matching_events.select("user_id", "ip_address").distinct()


def user_address_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a ring, a connected component of users linked by shared IP addresses.

    Users share an IP if both have a successful event from it. Each ring is identified by its
    smallest user_id and includes user and IP counts. An isolated user forms a singleton ring.
    """
    links = _user_ip_links(read_table(spark, data_dir, "auth_events"))
    # Link each IP's users to its smallest user_id to connect them without generating all pairs.
    min_user_per_ip = links.groupBy("ip_address").agg(
        *to_aliased_columns(first_user="min(user_id)")
    )
    edges = materialize(
        lookup(links, min_user_per_ip, ["ip_address"], "inner").drop("ip_address")
    )
    components = graph.connected_components(edges.toDF("a", "b")).toDF(
        "user_id", "component"
    )

    # Attribute each IP only to its smallest user_id so that it is counted once per ring.
    users = edges.groupBy("user_id").agg(
        *to_aliased_columns(addresses="count_if(user_id = first_user)")
    )
    component_or_self = columns(component="coalesce(component, user_id)")
    members = materialize(
        users.join(components, "user_id", "left").withColumns(component_or_self)
    )
    rings = members.groupBy("component").agg(
        *to_aliased_columns(
            ring_id="min(user_id)",
            ring_users="count(*)",
            ring_addresses="sum(addresses)",
        )
    )
    return lookup(members, rings, ["component"], "inner").drop("component", "addresses")


def fraud_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distance, in shared-IP hops, to the nearest user with confirmed fraud.

    A user has confirmed fraud, and 0 hops, if the latest verdict on any of their events is fraud.
    Distance ties are broken by the smallest user_id. Unreachable users are omitted.
    """
    events = read_table(spark, data_dir, "auth_events")
    confirmed_fraud = fraud_labels(read_table(spark, data_dir, "fraud_reviews")).filter(
        "label"
    )
    fraud_events = lookup(
        events.filter("user_id != ''"), confirmed_fraud, ["log_id"], "left_semi"
    )
    return graph.multi_source_bfs(
        fraud_events.select("user_id").distinct(), _user_ip_links(events)
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, passes: int = 10, own_weight: float = 0.5
) -> DataFrame:
    """Propagate risk scores through shared IP addresses to surface neighbours of risky users.

    ``base_score`` is the user's maximum risk score, and ``own_weight`` is its weight in
    ``spread_score`` on each iteration. Users with no shared IP keep their base score.
    """
    events = read_table(spark, data_dir, "auth_events")
    scores = (
        score_events(events)
        .groupBy("user_id")
        .agg(*to_aliased_columns(base_score="max(risk_score)"))
    )
    return graph.propagate_scores(_user_ip_links(events), scores, passes, own_weight)


def approx_similar_attackers(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.5,
    least_targets: int = 5,
    exact: bool = False,
) -> DataFrame:
    """Find IP pairs whose failed attempts target similar users, suggesting a shared campaign.

    ``similarity`` is the Jaccard similarity of the two sets of targeted users. IPs with fewer than
    ``least_targets`` targets are excluded. The false negative rate for a pair exactly at the
    threshold is 1%. Set ``exact`` to find every pair, which can be much slower.
    """
    targets = _user_ip_links(read_table(spark, data_dir, "auth_events"), "FAILED")
    similarity_join = similar_sets if exact else likely_similar_sets
    pairs = similarity_join(targets.toDF("member", "owner"), threshold, least_targets)
    return pairs.toDF("address_a", "address_b", "shared_users", "similarity")
