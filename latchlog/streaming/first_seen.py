"""Streaming deduplication that handles arbitrarily late duplicates and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.streaming.runner import WALL_CLOCK


def first_seen(stream: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Emit one row per key, in the batch where the key first appears. Requires update mode.

    ``dropDuplicates`` would send all duplicates of a row to the same task, and can't choose which
    row to keep. An aggregation combines duplicates before the shuffle. Because it emits a key in
    every batch that contains it, the key's first and last batch timestamps are also tracked; they
    are equal only in the first batch.
    """
    return (
        stream.withColumns(columns(_batch=WALL_CLOCK))
        .groupBy(*keys)
        .agg(*to_aliased_columns(_is_new="min(_batch) = max(_batch)", **aggregates))
        .filter("_is_new")
        .drop("_is_new")
    )
