"""Run the risk scoring and session alert jobs concurrently with a shared operations log."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.sinks.log import JobLog
from latchlog.storage.workspace import Workspace, create_scratch_workspace
from latchlog.streaming.replay import replay_table
from latchlog.streaming.risk_scoring import start_risk_scoring
from latchlog.streaming.runner import StreamConfig
from latchlog.streaming.session_alerts import start_session_alerts


def run_main_jobs(
    workspace: Workspace, data_dir: str, log_level: str = "INFO"
) -> dict[str, str]:
    """Process both recorded feeds, logging to ``log``, and return each feed's archive path."""
    jobs = {"auth": start_risk_scoring, "session": start_session_alerts}
    queries = [
        start_job(
            replay_table(workspace.spark, data_dir, f"{feed}_stream"),
            workspace.path(feed),
            StreamConfig(workspace.path(f"{feed}-progress")),
            clock="arrived_at",
            log=workspace.path("log"),
            log_level=log_level,
        )
        for feed, start_job in jobs.items()
    ]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    return {feed: workspace.path(feed) for feed in jobs}


def operations_log_job(
    spark: SparkSession, data_dir: str, log_level: str = "INFO"
) -> DataFrame:
    """Run both main jobs and return their log: audit entries, alerts and all rejected records.

    Each entry includes its level and kind, so that alerts and errors can be routed separately.
    """
    workspace = create_scratch_workspace(spark, "operations")
    run_main_jobs(workspace, data_dir, log_level)
    return JobLog(spark, workspace.path("log")).entries()
