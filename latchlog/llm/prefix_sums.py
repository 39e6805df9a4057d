"""Exact running totals within groups of any size, ordered by a hashed key.

Input rows have the columns ``group``, ``key`` (a uniform 64-bit hash) and ``amount``. Equal-width
key ranges partition a group evenly, so each range is sorted and summed by its own task, and only
the range totals are sorted per group. No sampling is needed to find the range boundaries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, shiftright

from latchlog.llm.tasks import stored
from latchlog.session import task_count

_RANGES_PER_TASK = 4


class PrefixSums:
    """Range-partitioned prefix sums of ``amount`` within each group.

    ``ranges`` has one row per group and key range: ``cell``, ``group``, ``amount`` and ``start``.
    """

    def __init__(self, rows: DataFrame):
        range_bits = (_RANGES_PER_TASK * task_count(rows.sparkSession) - 1).bit_length()
        rows = rows.withColumn("range", shiftright("key", 64 - range_bits))
        # A single non-null key lets the window and the join in ``running`` share a shuffle.
        partition_key = concat_ws(":", "range", "group")
        self._rows = rows.withColumn("cell", partition_key).drop("range")
        range_totals = rows.groupBy("group", "range").agg(
            F.sum("amount").alias("amount")
        )
        range_offset = _exclusive_prefix_sum(
            Window.partitionBy("group").orderBy("range")
        )
        self.ranges = stored(
            range_totals.withColumns(
                {"cell": partition_key, "start": range_offset}
            ).drop("range")
        )

    def totals(self) -> DataFrame:
        """Return the total amount of each group as (group, total)."""
        return self.ranges.groupBy("group").agg(F.sum("amount").alias("total"))

    def running(self, ranges: DataFrame | None = None) -> DataFrame:
        """Return the rows with ``before``, the sum of ``amount`` over preceding rows in the group.

        Group-level columns joined onto ``ranges`` are propagated to the rows without an extra
        shuffle, which avoids hot keys.
        """
        range_offsets = (self.ranges if ranges is None else ranges).drop(
            "group", "amount"
        )
        range_window = Window.partitionBy("cell").orderBy("key", "amount")
        rows = self._rows.withColumn(
            "before", _exclusive_prefix_sum(range_window)
        ).join(range_offsets.hint("merge"), "cell")
        return rows.withColumn("before", col("start") + col("before")).drop(
            "cell", "start"
        )


def _exclusive_prefix_sum(window: Window) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("amount").over(cumulative_window) - col("amount")
