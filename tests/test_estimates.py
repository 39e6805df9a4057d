"""Tests that approximate reports stay within their stated error bounds."""

import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter

from latchlog.jobs import history
from latchlog.plans import networks
from latchlog.registry import QUERIES
from tests import by_hand
from tests.support import assert_rows, group_by, collect_records, collect_rows


def test_approx_active_users_and_addresses_within_error_bound(spark, tables):
    events = [event for event in tables.rows("auth_events") if event.event_time]
    by_day = group_by(events, lambda event: event.event_time.date())
    rows = collect_rows(QUERIES["approx_active_users"](spark, tables.dir))
    assert sorted(day for day, *_ in rows) == sorted(by_day)
    for day, *estimates in rows:
        week_events = [
            event
            for days_ago in range(7)
            for event in by_day[day - dt.timedelta(days=days_ago)]
        ]
        exact_counts = (
            len({getattr(event, column) for event in window_events} - {None, ""})
            for window_events in (by_day[day], week_events)
            for column in ("user_id", "ip_address")
        )
        for estimate, exact in zip(estimates, exact_counts, strict=True):
            assert abs(estimate - exact) <= 0.05 * exact


def test_sketches_stay_small_and_support_date_range_queries(spark, tmp_path):
    for day, start_id in ((1, 0), (1, 200_000), (20, 400_000), (21, 900_000)):
        events = spark.range(start_id, start_id + 400_000).selectExpr(
            f"timestamp('2026-01-{day}') AS event_time",
            "string(id) AS user_id",
            "'' AS ip_address",
        )
        history.merge_activity_sketches(events, str(tmp_path))
    date_range = dt.date(2026, 1, 1), dt.date(2026, 1, 20)
    (active,) = collect_records(history.count_active(spark, str(tmp_path), *date_range))
    assert abs(active.users - 800_000) < 16_000 and active.addresses == 0
    assert (
        max(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 100_000
    )


def test_approx_amount_quantiles_within_rank_error_bound(spark, tables):
    def is_valid_payment(event):
        return "TXN" in (event.event_type or "") and 0 < (event.amount or 0) < math.inf

    payments = {
        event.log_id: event
        for event in tables.rows("auth_events")
        if is_valid_payment(event)
    }
    by_country = group_by(
        payments.values(), lambda event: (event.country or "").upper()
    )
    rows = collect_records(QUERIES["approx_amount_quantiles"](spark, tables.dir))
    keys = [
        (country, percentile) for country in by_country for percentile in (50, 90, 99)
    ]
    assert sorted((row.country, row.pct) for row in rows) == sorted(keys)
    for row in rows:
        amounts = sorted(event.amount for event in by_country[row.country])
        assert row.txn_count == len(amounts)
        assert row.high_count == sum(amount >= 10_000 for amount in amounts)
        ranks = range(
            bisect_left(amounts, row.amount) + 1, bisect_right(amounts, row.amount) + 1
        )
        rank_error = min(abs(rank - row.pct * len(amounts) / 100) for rank in ranks)
        assert rank_error <= 0.005 * len(amounts) + 1


def test_approx_heavy_addresses_within_error_bound(spark, tables):
    exact_counts = Counter(
        r.address for r in by_hand.get_valid_auth_records(tables) if r.address
    )
    rows = collect_rows(QUERIES["approx_heavy_addresses"](spark, tables.dir))
    total = exact_counts.total()
    heavy_hitters = {
        address for address, count in exact_counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters <= {address for address, *_ in rows}
    for address, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[address] >= 0.001 * total
        assert abs(estimate - exact_counts[address]) <= 0.001 * total


def test_approx_similar_attackers_precision_and_recall(spark, tables):
    _, exact_pairs = tables.sql(networks.ALL_SIMILAR_ATTACKERS_SQL)
    assert_rows(
        networks.approx_similar_attackers(spark, tables.dir, exact=True), exact_pairs
    )
    approx_pairs = collect_rows(networks.approx_similar_attackers(spark, tables.dir))
    assert set(approx_pairs) <= set(exact_pairs) and len(approx_pairs) == len(
        set(approx_pairs)
    )
    assert len(approx_pairs) >= int(0.9 * len(exact_pairs))
    assert set(approx_pairs) >= {pair for pair in exact_pairs if pair[3] >= 0.7}
