"""Joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    Spark broadcasts ``table`` only if it is small enough. Otherwise adaptive query execution
    splits skewed partitions across tasks, but only when both sides come directly from a shuffle.
    A side that was just grouped by the join key would skip its shuffle and prevent this. Null-safe
    equality gives the join its own key expressions, so skew join handling is always possible.
    """
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = expr(
        " AND ".join(f"`{key}` <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
