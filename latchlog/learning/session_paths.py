"""A Markov model of page transitions, used to score how anomalous each session's path is."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import to_aliased_columns
from latchlog.operators import ordered, session_feed
from latchlog.operators.joins import lookup
from latchlog.sources.tables import read_table
from latchlog.storage.tables import publish
from latchlog.storage.workspace import materialize, create_scratch_workspace

TRANSITION_KEY = ["from_path", "to_path"]


def extract_page_views(records: DataFrame) -> DataFrame:
    """Return (session_id, time, to_path, seq_no) for each distinct record with a URL path."""
    return (
        session_feed.get_session_steps(records, to_path=session_feed.URL_PATH)
        .filter("to_path IS NOT NULL")
        # Deduplicate on the SHA-256 digest to avoid shuffling full payloads.
        .groupBy(
            "session_id",
            "time",
            "to_path",
            *to_aliased_columns(digest="unhex(sha2(payload, 256))"),
        )
        .agg(*to_aliased_columns(seq_no="min(seq_no)"))
        .drop("digest")
    )


def session_path_surprise(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score each session by the mean negative log probability of its page transitions.

    The transition counts are published as a new version of ``model``.
    """
    page_views = materialize(
        extract_page_views(read_table(spark, data_dir, "session_stream"))
    )
    with_previous_path = ordered.running(
        page_views,
        ["session_id"],
        ["time", "seq_no"],
        from_path=ordered.latest("to_path"),
    )
    transitions = materialize(
        with_previous_path.filter("from_path IS NOT NULL").select(
            "session_id", *TRANSITION_KEY
        )
    )
    transition_counts = publish(
        transitions.groupBy(*TRANSITION_KEY).agg(
            *to_aliased_columns(move_count="count(*)")
        ),
        model or create_scratch_workspace(spark, "paths").path("move-counts"),
    )

    (num_paths,) = page_views.selectExpr("count(DISTINCT to_path)").first()
    outgoing_counts = transition_counts.groupBy("from_path").agg(
        *to_aliased_columns(leaving="sum(move_count)")
    )
    # Add-one (Laplace) smoothing ensures that no transition has zero probability.
    cost_expr = f"ln((leaving + {num_paths}) / (move_count + 1)) AS cost"
    costs = lookup(
        transition_counts, outgoing_counts, ["from_path"], "inner"
    ).selectExpr(*TRANSITION_KEY, cost_expr)
    return (
        lookup(transitions, costs, TRANSITION_KEY, "inner")
        .groupBy("session_id")
        .agg(*to_aliased_columns(moves="count(*)", surprise="avg(cost)"))
    )
