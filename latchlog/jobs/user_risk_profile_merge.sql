SELECT user_id,
    count(*) AS event_count,
    count(*) FILTER (is_failed_auth) AS failed_events,
    sum(risk_score)::BIGINT AS score_sum,
    max(risk_score) AS max_score,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    first(auth_status ORDER BY event_time DESC NULLS LAST, log_id DESC) AS last_status
FROM {scored_events}
WHERE user_id <> ''
GROUP BY user_id
