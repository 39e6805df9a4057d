"""Group alerts into incidents that each last a fixed duration from their first alert.

Whether an alert opens an incident depends recursively on when the previous incident opened. To
avoid scanning each account sequentially in one task, every alert is linked to the alert that
would open the next incident, and the resulting chains are resolved by pointer doubling.
"""

import datetime as dt

from pyspark.sql import DataFrame

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.functions.time import to_micros
from latchlog.operators import ordered
from latchlog.operators.joins import lookup
from latchlog.storage.workspace import materialize

ACCOUNT = "account_number"


def group_into_incidents(alerts: DataFrame, duration: dt.timedelta) -> DataFrame:
    """Group rows (account_number, seq_no, arrived_at, alerts) into incidents in seq_no order.

    An alert opens a new incident if it arrived at least ``duration`` after the account's current
    incident opened; otherwise it belongs to the current one. The ``alerts`` column holds the
    number of alerts each row represents.
    """
    duration_us = to_micros(duration)
    steps = materialize(_group_by_clock_step(alerts, duration_us))

    # Buckets are one duration wide and incidents open at least that far apart, so a step's
    # incident opened in the same bucket or the previous one.
    bucket = f"clock - pmod(clock, {duration_us})"
    incident_starts = _find_opening_steps(steps, duration_us).selectExpr(
        ACCOUNT,
        f"explode(array({bucket}, {bucket} + {duration_us})) AS slot",
        "clock AS opened",
    )
    aggs = to_aliased_columns(
        first_seq_no="min(first_seq_no)",
        last_seq_no="max(last_seq_no)",
        alerts="sum(alerts)",
    )
    return (
        lookup(
            steps.withColumns(columns(slot=bucket)),
            incident_starts,
            [ACCOUNT, "slot"],
            "inner",
        )
        .filter(f"clock - opened BETWEEN 0 AND {duration_us - 1}")
        .groupBy(ACCOUNT, *to_aliased_columns(opened_at="timestamp_micros(opened)"))
        .agg(*aggs)
    )


def _group_by_clock_step(alerts: DataFrame, duration_us: int) -> DataFrame:
    """Group alerts by ``clock``, the running maximum of the account's arrival times.

    Only an alert that advances the clock can open an incident. ``opens`` flags the steps that
    are guaranteed to: the first, and any that advance the clock by at least ``duration_us``.
    """
    arrival = "unix_micros(arrived_at)"
    with_prev_max = ordered.running(
        alerts, [ACCOUNT], ["seq_no"], before=ordered.running_max(arrival)
    )
    return with_prev_max.groupBy(
        ACCOUNT, *to_aliased_columns(clock=f"greatest(before, {arrival})")
    ).agg(
        *to_aliased_columns(
            first_seq_no="min(seq_no)",
            last_seq_no="max(seq_no)",
            alerts="sum(alerts)",
            opens=f"bool_or(before IS NULL OR {arrival} - before >= {duration_us})",
        )
    )


def _find_opening_steps(steps: DataFrame, duration_us: int) -> DataFrame:
    """Return the steps that open an incident. Each iteration doubles the resolved chain length."""
    nodes = materialize(
        _with_successors(steps, duration_us).withColumns(columns(jump="successor"))
    )
    while not (active_nodes := nodes.filter("opens AND jump IS NOT NULL")).isEmpty():
        reached = active_nodes.selectExpr(ACCOUNT, "jump AS clock", "true AS reached")
        next_jumps = nodes.selectExpr(ACCOUNT, "clock AS jump", "jump AS further")
        joined = lookup(
            lookup(nodes, reached, [ACCOUNT, "clock"]), next_jumps, [ACCOUNT, "jump"]
        )
        updates = columns(opens="coalesce(reached, opens)", jump="further")
        nodes = materialize(joined.withColumns(updates).select(nodes.columns))
    successors = nodes.filter("opens").select(ACCOUNT, "successor")
    return steps.filter("opens").select(ACCOUNT, "clock").union(successors)


def _with_successors(steps: DataFrame, duration_us: int) -> DataFrame:
    """Find each step's ``successor``, the first step at least ``duration_us`` later.

    Steps are dropped if they have no successor or it is already known to open an incident.
    """
    steps_and_probes = steps.selectExpr(
        ACCOUNT, "clock", "opens", "explode(array(false, true)) AS is_probe"
    )
    descending_order = [f"-clock - if(is_probe, {duration_us}, 0)", "is_probe"]
    next_step = ordered.latest("if(is_probe, NULL, struct(clock, opens))")
    return (
        ordered.running(steps_and_probes, [ACCOUNT], descending_order, found=next_step)
        .filter("is_probe AND NOT found.opens")
        .selectExpr(ACCOUNT, "clock", "opens", "found.clock AS successor")
    )
