WITH per_user AS (
    SELECT event_day, user_id,
        sum(risk_score)::BIGINT AS score_sum,
        count(*) AS suspicious_events,
        first(log_id ORDER BY risk_score DESC, event_time, log_id) AS worst_log_id,
        first(reasons ORDER BY risk_score DESC, event_time, log_id) AS worst_reasons
    FROM {scored_events}
    WHERE is_suspicious AND user_id <> '' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT event_day,
    (row_number() OVER (PARTITION BY event_day ORDER BY score_sum DESC, user_id))::INT AS place,
    * EXCLUDE (event_day)
FROM per_user
QUALIFY place <= 10
