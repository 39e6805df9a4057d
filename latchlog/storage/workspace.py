"""Per-run scratch directories, and helpers that truncate lineage by writing to them.

This is the only module in the library that deletes files, and it only deletes files created by
the same run.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from latchlog.session import is_local, overridden
from latchlog.storage.folder import Folder
from latchlog.storage.frames import write_table

# The cache is too short-lived to benefit from compression, and full payloads make batches large.
_TEMP_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1000",
}

_active_scope: ContextVar[list["Workspace"] | None] = ContextVar(
    "scratch_scope", default=None
)


class Workspace(Folder):
    """A new, uniquely named directory whose contents are owned by the current run."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()

    def discard(self, location: str) -> None:
        """Delete a file or directory. Raise PermissionError if it is outside this workspace."""
        target = self._fs.makeQualified(self._path_class(location))
        if not f"{target.toString()}/".startswith(f"{self.uri}/"):
            raise PermissionError(f"{location} was not made by this run")
        self._fs.delete(target, True)

    def close(self) -> None:
        """Delete the whole workspace."""
        self.discard(self.uri)


def shared_directory(spark: SparkSession) -> str:
    """The folder that every executor can reach, as spark.checkpoint.dir names it.

    Where that is unset, a single process uses a temporary folder. A cluster uses its warehouse,
    unless each machine would have its own.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="latchlog-"))
        return context.getCheckpointDir()
    warehouse = Folder(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.uri.startswith("file:") and not context.master.startswith(
        "local-cluster"
    ):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse.path("latchlog-scratch")


def create_scratch_workspace(spark: SparkSession, label: str) -> Workspace:
    """Create a workspace in the shared directory, deleted when the enclosing scope exits."""
    workspace = Workspace(spark, shared_directory(spark), f"latchlog-{label}")
    workspaces = _active_scope.get()
    if workspaces is not None:
        workspaces.append(workspace)
    return workspace


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch workspaces created inside the block.

    DataFrames read scratch data lazily, so consume them within the block. Like Spark's own
    checkpoints, workspaces created outside any scope are not cleaned up.
    """
    workspaces: list[Workspace] = []
    token = _active_scope.set(workspaces)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for workspace in workspaces:
            workspace.close()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch table that survives executor loss.

    This truncates the lineage and gives the planner accurate sizes for choosing a join strategy.
    """
    return write_table(
        rows, create_scratch_workspace(rows.sparkSession, "step").path("rows")
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in the block. Lost partitions are recomputed."""
    with overridden(rows.sparkSession, _TEMP_CACHE_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
