SELECT log_id, event_day, auth_status,
    is_failed_auth, is_suspicious, risk_score, risk_level, reasons
FROM {scored_events}
