"""Registry of all reports and jobs that run over a directory of tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from latchlog.jobs import (
    cleaning,
    compaction,
    daily_archive,
    erasure,
    history,
    publishing,
    unified_log,
)
from latchlog.learning import (
    anomalies,
    forecast,
    fraud,
    peer_groups,
    rule_weights,
    session_paths,
    templates,
)
from latchlog.plans import (
    documents,
    feed_quality,
    host_health,
    networks,
    payments,
    risk_reports,
    rule_tuning,
    score_monitoring,
    session_funnel,
    sign_in_attacks,
    takeovers,
    transport,
)
from latchlog.sources import tables
from latchlog.streaming import (
    account_states,
    alert_correlation,
    alert_suppression,
    failure_bursts,
    failure_streaks,
    forwarding,
    heavy_addresses,
    message_tables,
    operations_log,
    risk_scoring,
    risk_tables,
    session_alerts,
    silent_hosts,
    topics,
    user_sessions,
)

TableQuery = Callable[[SparkSession, str], DataFrame]

_QUERIES: tuple[TableQuery, ...] = (
    cleaning.auth_validation_quarantine,
    cleaning.dead_letter_replay,
    compaction.archive_compaction,
    daily_archive.archive_day_scan,
    daily_archive.archive_retention,
    daily_archive.archive_refile_by_event_day,
    history.risk_backfill,
    history.user_risk_profile_merge,
    history.approx_active_users,
    publishing.auth_publish_job,
    publishing.session_publish_job,
    unified_log.unified_auth_log,
    unified_log.alert_last_risk,
    peer_groups.user_behaviour_clusters,
    anomalies.event_anomaly_scores,
    forecast.traffic_forecast,
    fraud.fraud_classifier,
    rule_weights.rule_weight_fit,
    session_paths.session_path_surprise,
    templates.log_template_mining,
    documents.auth_rule_inputs,
    documents.auth_output_documents,
    documents.session_output_documents,
    documents.session_log_lines,
    documents.auth_message_parse,
    feed_quality.record_accounting,
    feed_quality.payload_schema_profile,
    feed_quality.failed_definition_comparison,
    feed_quality.lateness_audit,
    host_health.host_failure_spikes,
    host_health.ingest_lag_by_host,
    networks.user_address_rings,
    networks.fraud_exposure_hops,
    networks.risk_propagation,
    networks.approx_similar_attackers,
    payments.transaction_velocity,
    payments.duplicate_transactions,
    payments.approx_amount_quantiles,
    risk_reports.risk_level_summary,
    risk_reports.top_risk_users_daily,
    risk_reports.auth_outcome_cube,
    risk_reports.failure_patterns,
    risk_reports.error_detail_lookup,
    rule_tuning.risk_rule_hits,
    rule_tuning.risk_rule_overlap,
    rule_tuning.risk_rule_change_impact,
    rule_tuning.risk_threshold_backtest,
    session_funnel.session_payment_funnel,
    sign_in_attacks.password_spray_sources,
    sign_in_attacks.country_hops,
    sign_in_attacks.new_address_logins,
    sign_in_attacks.lockout_episodes,
    sign_in_attacks.shared_session_ids,
    takeovers.sprayed_account_entries,
    takeovers.dormant_user_returns,
    takeovers.payments_after_profile_change,
    score_monitoring.risk_level_drift,
    score_monitoring.risk_score_corrections,
    score_monitoring.verdict_coverage,
    transport.delivery_summary,
    transport.delivery_reconciliation,
    transport.shard_throughput,
    transport.topic_offset_audit,
    transport.topic_peek,
    tables.remote_table_preview,
    failure_bursts.stream_failure_bursts,
    user_sessions.stream_user_sessions,
    silent_hosts.stream_silent_hosts,
    alert_correlation.stream_alert_correlation,
    alert_suppression.stream_alert_suppression,
    failure_streaks.stream_success_after_failures,
    forwarding.stream_relay_job,
    forwarding.stream_drop_resends,
    forwarding.topic_publish_high_risk,
    heavy_addresses.approx_heavy_addresses,
    message_tables.message_table_select,
    message_tables.message_table_insert,
    risk_scoring.risk_scoring_job,
    risk_tables.risk_table_upsert,
    risk_tables.stream_risk_windows,
    risk_tables.stream_customer_enrichment,
    session_alerts.session_alert_job,
    topics.topic_archive_job,
    topics.topic_echo_job,
    topics.topic_consume_from_latest,
    topics.topic_latest_per_key,
    erasure.archive_account_erasure,
    operations_log.operations_log_job,
    account_states.stream_account_state_check,
)

QUERIES = {query.__name__: query for query in _QUERIES}
