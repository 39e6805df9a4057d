"""K-means clustering of users into behavioural peer groups, with each user's centroid distance."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast

from latchlog.functions.sql import expand_template, to_aliased_columns, struct
from latchlog.operators.events import deduplicate_events, score_events
from latchlog.operators.rules import IS_TRANSACTION
from latchlog.sources.tables import read_table
from latchlog.storage.tables import new_edition
from latchlog.storage.workspace import cached, materialize, create_scratch_workspace

# Each feature is the fraction of a user's events that match its predicate.
SHARE_FEATURES = {
    "failed_share": "is_failed_auth",
    "suspicious_share": "is_suspicious",
    "txn_share": IS_TRANSACTION,
    "night_share": "hour(event_time) < 6",
}
_GRID_STEPS = 20
_SEEDS = (1, 2)


def compute_behaviour_shares(events: DataFrame) -> DataFrame:
    """Compute each user's share of failed, suspicious, transaction and night-time events."""
    flags = deduplicate_events(
        score_events(events.filter("user_id != ''")), "user_id", **SHARE_FEATURES
    )
    return flags.groupBy("user_id").agg(
        *to_aliased_columns(
            **expand_template("count_if({}) / count(*)", SHARE_FEATURES)
        )
    )


def _feature_vector() -> Column:
    return array_to_vector(array(*SHARE_FEATURES)).alias("features")


def train_peer_groups(users: DataFrame, groups: int) -> KMeansModel:
    """Fit k-means on binned user features once per seed and return the lowest-cost model.

    Users are binned into at most 21 ** 4 grid cells of width 1/20, each weighted by its user
    count. This makes the cost of the k-means iterations independent of the number of users, and
    the result independent of row order.
    """
    binned_features = expand_template(
        f"rint({{}} * {_GRID_STEPS}) / {_GRID_STEPS}", SHARE_FEATURES
    )
    cells = (
        users.groupBy(*to_aliased_columns(**binned_features))
        .count()
        .repartition(1)
        .sortWithinPartitions(*SHARE_FEATURES)
    )
    kmeans = KMeans(k=groups, weightCol="count", predictionCol="cluster_no", tol=3e-3)
    with cached(cells.select(_feature_vector(), "count")) as points:
        models = [kmeans.fit(points, {kmeans.seed: seed}) for seed in _SEEDS]
    return min(models, key=lambda model: model.summary.trainingCost)


def assign_peer_groups(users: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid. Also works for users unseen in training."""
    return model.transform(users.select("*", _feature_vector())).drop("features")


def user_behaviour_clusters(
    spark: SparkSession, data_dir: str, model: str | None = None, groups: int = 6
) -> DataFrame:
    """Cluster users by behaviour and compute each user's distance to their cluster mean.

    Saves the centroids as a new version of ``model``. Use ``KMeansModel.load`` to assign new users.
    """
    users = materialize(
        compute_behaviour_shares(read_table(spark, data_dir, "auth_events"))
    )
    if users.isEmpty():
        return users.selectExpr("*", "0 AS cluster_no", "0D AS distance")
    kmeans_model = train_peer_groups(users, groups)
    with new_edition(
        spark, model or create_scratch_workspace(spark, "peer-groups").uri
    ) as folder:
        kmeans_model.save(folder.path("model"))

    assignments = assign_peer_groups(users, kmeans_model)
    # One row per cluster, so this is small enough to broadcast.
    means = assignments.groupBy("cluster_no").agg(
        *to_aliased_columns(mean=struct(expand_template("avg({})", SHARE_FEATURES)))
    )
    squared_distance = " + ".join(
        f"pow({name} - mean.{name}, 2)" for name in SHARE_FEATURES
    )
    return assignments.join(broadcast(means), "cluster_no").selectExpr(
        "user_id",
        *SHARE_FEATURES,
        "cluster_no",
        f"sqrt({squared_distance}) AS distance",
    )
