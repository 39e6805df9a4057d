"""Tests that the ML jobs are accurate on held-out data and free of data leakage."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from latchlog import plain_sql
from latchlog.learning import (
    anomalies,
    forecast,
    fraud,
    peer_groups,
    rule_weights,
    templates,
)
from latchlog.operators.events import fraud_labels
from latchlog.sources.tables import read_table
from latchlog.storage.tables import current_snapshot
from tests import by_hand
from tests.support import (
    TableSet,
    assert_rows,
    parse_utc,
    group_by,
    collect_records,
    collect_rows,
)

TRAIN_CUTOFF = parse_utc("2026-01-12")


def area_under_roc(rows):
    positive_scores = [row.fraud_probability for row in rows if row.label is True]
    negative_scores = [row.fraud_probability for row in rows if row.label is False]
    return (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2


def test_fraud_model_beats_rules_on_holdout_auc(spark, recorded, tmp_path):
    rows = collect_records(
        fraud.fraud_classifier(spark, recorded("sf0.1").dir, str(tmp_path))
    )
    reported_auc = current_snapshot(spark, str(tmp_path)).read_note("evaluation.json")[
        "area_under_roc"
    ]
    assert reported_auc["fraud_probability"] == pytest.approx(area_under_roc(rows))
    assert reported_auc["fraud_probability"] > max(0.8, reported_auc["risk_score"])


def test_fraud_probabilities_ignore_future_reviews_and_row_order(
    spark, tables, tmp_path
):
    events, reviews = (
        list(map(vars, tables.rows(t))) for t in ("auth_events", "fraud_reviews")
    )
    future_reviews = [
        dict(
            review_id=10**9 + i,
            log_id=event["log_id"],
            reviewed_at=TRAIN_CUTOFF,
            is_fraud=True,
        )
        for i, event in enumerate(events)
    ]
    modified_tables = TableSet.write(
        tmp_path, auth_events=events[::-1], fraud_reviews=reviews + future_reviews
    )
    baseline_df, modified_df = (
        fraud.fraud_classifier(spark, t.dir).drop("label")
        for t in (tables, modified_tables)
    )
    predictions = collect_rows(baseline_df)
    holdout_ids = {
        e["log_id"]
        for e in events
        if e["event_time"] and e["event_time"] >= TRAIN_CUTOFF
    }
    assert sorted(log_id for log_id, _ in predictions) == sorted(holdout_ids)
    assert all(0 <= probability <= 1 for _, probability in predictions)
    assert_rows(modified_df, predictions)


def test_regularized_loss_gradient_is_zero_at_fitted_rule_weights(spark, tables):
    labelled_sql = (
        "SELECT reasons, label FROM {scored_events} JOIN {fraud_labels} USING (log_id)"
    )
    events = tables.sql(plain_sql.expand_subqueries(labelled_sql))[1]
    fit = collect_records(rule_weights.rule_weight_fit(spark, tables.dir))
    labels = np.array([label for _, label in events])
    if len(set(labels)) < 2:
        assert not fit
        return
    assert len(fit) == 8
    features = np.array(
        [[row.term in f"INTERCEPT {reasons}" for row in fit] for reasons, _ in events]
    )
    weights = np.log([row.odds_ratio for row in fit])
    residuals = 1 / (1 + np.exp(-(features @ weights))) - labels
    regularized_weights = weights * [row.term != "INTERCEPT" for row in fit]
    assert residuals @ features / len(
        events
    ) + 0.01 * regularized_weights == pytest.approx(0, abs=1e-10)
    assert [row.fired for row in fit] == features.sum(axis=0).tolist()


def test_rule_weight_fit_is_empty_for_single_class(spark, tmp_path):
    review = dict(review_id=1, log_id="a", reviewed_at=TRAIN_CUTOFF, is_fraud=True)
    tables = TableSet.write(
        tmp_path, auth_events=[dict(log_id="a")], fraud_reviews=[review]
    )
    assert rule_weights.rule_weight_fit(spark, tables.dir).isEmpty()


def test_peer_groups_explain_most_variance(spark, recorded, tmp_path):
    model_dir = str(tmp_path / "model")
    result = peer_groups.user_behaviour_clusters(
        spark, recorded("sf0.01").dir, model_dir
    )
    rows = collect_rows(result)
    points = np.array([row[1:5] for row in rows])
    assert (
        sum(row[6] ** 2 for row in rows)
        <= 0.45 * np.square(points - points.mean(axis=0)).sum()
    )
    users = result.drop("cluster_no", "distance")
    model = KMeansModel.load(current_snapshot(spark, model_dir).path("model"))
    reassigned = peer_groups.assign_peer_groups(users, model)
    assert_rows(reassigned, [row[:6] for row in rows])


def test_peer_groups_report_correct_features_and_centroid_distances(spark, tables):
    features_sql = """
        SELECT user_id, avg(is_failed_auth::INT), avg(is_suspicious::INT), avg(is_txn::INT),
            avg(coalesce(hour(event_time) < 6, false)::INT)
        FROM {scored_events} WHERE user_id <> '' GROUP BY user_id"""
    result = peer_groups.user_behaviour_clusters(spark, tables.dir)
    assert_rows(
        result.drop("cluster_no", "distance"),
        tables.sql(plain_sql.expand_subqueries(features_sql))[1],
    )
    for cluster_no, members in group_by(
        collect_rows(result), lambda row: row[5]
    ).items():
        points = np.array([row[1:5] for row in members])
        distances = np.linalg.norm(points - points.mean(axis=0), axis=1)
        assert cluster_no in range(6) and [row[6] for row in members] == pytest.approx(
            distances
        )


def count_hourly_events(tables):
    events = {
        e.log_id: e for e in tables.rows("auth_events") if e.hostname and e.event_time
    }
    start_of_hour = dict(minute=0, second=0, microsecond=0)
    return Counter(
        (e.hostname, e.event_time.replace(**start_of_hour)) for e in events.values()
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, recorded, size):
    counts = count_hourly_events(recorded(size))
    rows = collect_rows(forecast.traffic_forecast(spark, recorded(size).dir))
    week = dt.timedelta(hours=168)
    baseline_sse = sum(
        (counts[host, hour - week] - actual) ** 2 for host, hour, _, actual in rows
    )
    assert (
        sum((predicted - actual) ** 2 for *_, predicted, actual in rows)
        < 0.8 * baseline_sse
    )


def test_forecast_covers_all_known_hosts_and_ignores_future_events(
    spark, tables, tmp_path
):
    counts = count_hourly_events(tables)
    rows = collect_rows(forecast.traffic_forecast(spark, tables.dir))
    hosts = {host for host, hour in counts if hour < TRAIN_CUTOFF}
    hours = [TRAIN_CUTOFF + dt.timedelta(hours=offset) for offset in range(168)]
    expected = [(host, hour, counts[host, hour]) for host in hosts for hour in hours]
    assert sorted((host, hour, actual) for host, hour, _, actual in rows) == sorted(
        expected
    )
    assert all(0 <= predicted < np.inf for _, _, predicted, _ in rows)
    train_events = [
        vars(e)
        for e in tables.rows("auth_events")
        if e.event_time and e.event_time < TRAIN_CUTOFF
    ]
    train_only_forecast = forecast.traffic_forecast(
        spark, TableSet.write(tmp_path, auth_events=train_events).dir
    )
    assert_rows(train_only_forecast.drop("actual"), [row[:3] for row in rows])


def test_outliers_score_highest_and_report_main_factor(spark, tmp_path):
    # Synthetic users, each with a distinct baseline hour, country, network and payment amount.
    events = [
        dict(
            log_id=f"{user}-{day}",
            user_id=f"user-{user}",
            event_time=parse_utc("2026-01-01") + dt.timedelta(days=day, hours=4 * user),
            country=f"C{user}",
            ip_address=f"240.{user}.0.{day}",
            amount=10.0**user + day / 100,
        )
        for user in range(4)
        for day in range(40)
    ]
    # Each value is an outlier for user-0 but normal for another user.
    outliers = {
        "hour": dict(event_time=parse_utc("2026-01-05 08:00")),
        "country": dict(country="C1"),
        "network": dict(ip_address="240.2.0.1"),
        "amount": dict(amount=1000.0),
    }
    events += [
        events[0] | overrides | dict(log_id=factor)
        for factor, overrides in outliers.items()
    ]
    scores = anomalies.event_anomaly_scores(
        spark, TableSet.write(tmp_path, auth_events=events).dir
    )
    top_anomalies = sorted(collect_records(scores), key=lambda row: row.anomaly_score)[
        -4:
    ]
    assert {(r.log_id, r.main_factor, r.risk_score) for r in top_anomalies} == {
        (f, f, 0) for f in outliers
    }


def test_anomaly_scores_detect_fraud_missed_by_rules(spark, recorded):
    data_dir = recorded("sf0.01").dir
    labels = fraud_labels(read_table(spark, data_dir, "fraud_reviews"))
    unflagged = anomalies.event_anomaly_scores(spark, data_dir).filter("risk_score = 0")
    auc = fraud.compute_roc_auc(unflagged.join(labels, "log_id"), "anomaly_score")
    assert auc["anomaly_score"] > 0.7


def test_each_user_event_gets_one_finite_anomaly_score(spark, tables):
    rows = collect_records(anomalies.event_anomaly_scores(spark, tables.dir))
    expected_ids = {
        event.log_id for event in tables.rows("auth_events") if event.user_id
    }
    assert sorted(row.log_id for row in rows) == sorted(expected_ids)
    assert all(0 <= row.anomaly_score < np.inf for row in rows)


def test_template_mining_extracts_templates_and_flags_surge(spark, tmp_path):
    rng = random.Random(4)
    start = parse_utc("2026-01-01")
    # Synthetic log lines: a constant baseline, plus a new template that spikes in a single hour.
    lines = [
        (
            hour,
            f"{rng.choice(['ledger', 'mail', 'batch'])} queue holds {rng.random()} entries",
        )
        for hour in [*range(48)] * 2
    ]
    lines += [(30, f"  disk {'/dev/a ' * n}is\tfull") for n in range(1, 26)]
    messages = [
        dict(
            topic="t",
            produced_at=start + dt.timedelta(hours=hour),
            msg_value=line.encode(),
        )
        for hour, line in lines
    ]
    tables = TableSet.write(tmp_path, topic_messages=messages)
    rows = collect_records(templates.log_template_mining(spark, tables.dir))
    expected_surge = ("disk <*> is full", start + dt.timedelta(hours=30))
    new_templates = {(row.template, row.hour_start) for row in rows if row.is_new}
    assert new_templates == {("<*> queue holds <*> entries", start), expected_surge}
    assert [(row.template, row.hour_start) for row in rows if row.is_surge] == [
        expected_surge
    ]


def test_every_line_is_counted_under_one_template(spark, tables):
    line_counts = Counter(
        (message.topic, message.produced_at.replace(minute=0, second=0, microsecond=0))
        for message in by_hand.decode_topic_messages(tables)
        for line in message.text.split("\n")
        if not by_hand.is_blank(line)
    )
    result = templates.log_template_mining(spark, tables.dir)
    hourly_counts = result.groupBy("topic", "hour_start").sum("line_count")
    assert_rows(hourly_counts, [(*key, count) for key, count in line_counts.items()])
