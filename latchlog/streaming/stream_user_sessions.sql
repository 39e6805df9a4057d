WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER history + INTERVAL 30 MINUTES AS after_break
    FROM {scored_events}
    WHERE event_time IS NOT NULL AND user_id <> ''
    WINDOW history AS (PARTITION BY user_id ORDER BY event_time, log_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY event_time) AS nth
    FROM marked
)
SELECT user_id,
    min(event_time) AS session_start,
    max(event_time) AS session_end,
    count(*) AS event_count,
    count(*) FILTER (is_failed_auth) AS failed_events,
    sum(risk_score)::BIGINT AS score_sum,
    max(risk_score) AS max_score
FROM numbered
GROUP BY user_id, nth
