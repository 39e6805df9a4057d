WITH judged AS (
    SELECT log_id, count(DISTINCT is_fraud) AS opinions, min(epoch_us(reviewed_at)) AS first_us
    FROM fraud_reviews
    WHERE is_fraud IS NOT NULL
    GROUP BY log_id
)
SELECT risk_level,
    count(*) AS event_count,
    count(opinions) AS judged_events,
    count(*) FILTER (label) AS fraud_events,
    count(*) FILTER (opinions > 1) AS disputed_events,
    avg((first_us - epoch_us(event_time)) / 3.6e9) AS mean_hours_to_verdict
FROM {scored_events}
LEFT JOIN judged USING (log_id)
LEFT JOIN {fraud_labels} USING (log_id)
GROUP BY risk_level
