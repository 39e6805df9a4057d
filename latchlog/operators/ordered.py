"""Skew-resistant running aggregates per key.

A window partitioned by user or IP address sends all rows of a hot key to one task. ``running``
returns the same results but range-partitions hot keys into slices. It supports lag values, ranks,
cumulative sums, sliding sums and as-of joins.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from latchlog.functions.sql import literal, literals, to_aliased_columns, struct
from latchlog.operators.joins import lookup
from latchlog.session import task_count

LEAST_SLICE_ROWS = 25_000
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """A per-row value expression and the SQL templates that aggregate it.

    ``in_order`` is the window aggregate, ``any_order`` is the equivalent group-by aggregate, which
    can use each row's sort key ``_place``, and ``joined`` merges an earlier and a later partial
    result. ``counts_copies`` is true if duplicate rows affect the result.
    """

    value: str
    in_order: str
    any_order: str
    joined: str
    counts_copies: bool = False


def total(value: str) -> RunningAggregate:
    """Build an aggregate for the sum over preceding rows, or 0 if there are none."""
    merge_template = "coalesce({}, 0) + coalesce({}, 0)"
    return RunningAggregate(
        f"bigint({value})", "sum({})", "sum({})", merge_template, counts_copies=True
    )


def running_max(value: str) -> RunningAggregate:
    """Build an aggregate for the maximum over preceding rows."""
    return RunningAggregate(value, "max({})", "max({})", "greatest({}, {})")


def latest(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value in preceding rows."""
    max_by_template = "max_by({0}, _place) FILTER (WHERE ({0}) IS NOT NULL)"
    return RunningAggregate(
        value, "last({}, true)", max_by_template, "coalesce({1}, {0})"
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    drop_copies: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, computed over the strictly preceding rows with the same key.

    The ``order`` expressions sort ascending with nulls first and must uniquely identify each row
    within a key. ``drop_copies`` deduplicates identical rows first. Evenly spaced range boundaries
    are sampled by key and sort order, so a hot key is split into slices in proportion to its size.
    The window runs within each slice and is merged with the aggregate of the key's prior slices.

    ``rows`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    boundaries = _find_range_boundaries(rows, keys, order)
    input_df = rows.distinct() if drop_copies else rows
    if not boundaries:
        return input_df.select(
            "*",
            *to_aliased_columns(
                **_running_aggregate_exprs(aggregates, keys, order, carried=False)
            ),
        )

    slice_keys = [*keys, "_slice"]
    is_duplicate_sensitive = any(
        aggregate.counts_copies for aggregate in aggregates.values()
    )
    hot_key_df = (input_df if is_duplicate_sensitive else rows).filter(
        boundaries.is_hot
    )
    prior_slices_df = _aggregate_prior_slices(
        boundaries.slice(hot_key_df), keys, aggregates
    )
    # Safe to broadcast: at most two rows per boundary, and the task count limits the boundaries.
    joined_df = lookup(
        boundaries.slice(input_df), broadcast(prior_slices_df), slice_keys
    )
    return joined_df.select(
        *rows.columns,
        *to_aliased_columns(
            **_running_aggregate_exprs(aggregates, slice_keys, order, carried=True)
        ),
    )


def _aggregate_prior_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each key and slice, compute every aggregate over the key's prior slices."""
    slice_exprs, prior_slice_exprs = {}, {}
    for name, aggregate in aggregates.items():
        column = f"_in_{name}"
        slice_exprs[column] = aggregate.any_order.format(aggregate.value)
        prior_slice_exprs[column] = (
            f"{aggregate.in_order.format(column)} {_window(keys, ['_slice'])}"
        )
    per_slice_df = sliced_df.groupBy(*keys, "_slice").agg(
        *to_aliased_columns(**slice_exprs)
    )
    return per_slice_df.select(
        *keys, "_slice", *to_aliased_columns(**prior_slice_exprs)
    )


def _window(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return (
        f"OVER ({partition_clause} ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME})"
    )


def _running_aggregate_exprs(
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order: Sequence[str],
    carried: bool,
) -> dict[str, str]:
    return {
        name: aggregate.joined.format(
            f"_in_{name}" if carried else "NULL",
            f"{aggregate.in_order.format(aggregate.value)} {_window(keys, order)}",
        )
        for name, aggregate in aggregates.items()
    }


def bucket_index_sql(place: str, cuts: str, count: int) -> str:
    """Build a SQL binary search that counts the boundaries less than or equal to ``place``.

    ``cuts`` is a SQL expression for a sorted array of ``count`` boundaries.
    """
    step_sizes = (1 << bit for bit in reversed(range(count.bit_length())))
    should_advance = f"get({cuts}, found + step - 1) <= {place}"
    search_step = f"(found, step) -> if({should_advance}, found + step, found)"
    return f"aggregate(array({literals(step_sizes)}), 0, {search_step})"


@dataclass(frozen=True)
class _RangeBoundaries:
    """SQL expressions for a row's sort key, the sorted boundaries and the hot-key predicate."""

    place: str
    places: str
    count: int
    is_hot: str

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add the sort key ``_place`` and range index ``_slice`` (null and 0 for non-hot keys)."""
        slice_index = bucket_index_sql("_place", self.places, self.count)
        keyed_df = rows.select(
            "*", *to_aliased_columns(_place=f"if({self.is_hot}, {self.place}, NULL)")
        )
        return keyed_df.select(
            "*", *to_aliased_columns(_slice=f"if(_place IS NULL, 0, {slice_index})")
        )


def _find_range_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _RangeBoundaries | None:
    """Sample boundaries for ranges of roughly equal size, or return None if no key is hot."""
    row_count = rows.count()
    num_ranges = min(
        row_count // LEAST_SLICE_ROWS, SLICES_PER_TASK * task_count(rows.sparkSession)
    )
    if num_ranges < 2:
        return None
    key_hash = f"xxhash64({', '.join(keys) or 0})"
    sort_key = struct(
        {f"p{index}": expr for index, expr in enumerate([key_hash, *order])}
    )
    sample_df = rows.sample(
        min(num_ranges * SAMPLES_PER_SLICE / row_count, 1.0), seed=0
    )
    is_boundary = f"(place, number) -> number % {SAMPLES_PER_SLICE} = 0"
    boundaries_df = sample_df.selectExpr(
        f"filter(sort_array(collect_list({sort_key})), {is_boundary}) AS cuts"
    )
    boundaries_json, boundary_keys = boundaries_df.selectExpr(
        "to_json(cuts)", "cuts.p0"
    ).first()
    # A key with only one boundary fills less than two ranges, so it doesn't need to be split.
    hot_keys = [
        key for key, occurrences in Counter(boundary_keys).items() if occurrences > 1
    ]
    if not hot_keys:
        return None
    # JSON truncates timestamps, which is harmless: any sorted boundaries give the same result.
    boundaries_schema = boundaries_df.schema["cuts"].dataType.simpleString()
    boundaries_sql = (
        f"sort_array(from_json({literal(boundaries_json)}, '{boundaries_schema}'))"
    )
    return _RangeBoundaries(
        sort_key,
        boundaries_sql,
        len(boundary_keys),
        f"{key_hash} IN ({literals(hot_keys)})",
    )
