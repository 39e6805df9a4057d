SELECT log_id, user_id, event_time,
    count(*) OVER last_day AS window_payments,
    (sum(round(amount * 100)::BIGINT) OVER last_day)::BIGINT AS window_cents
FROM {scored_events}
WHERE is_txn AND auth_status = 'SUCCESS' AND event_time IS NOT NULL AND user_id <> ''
    AND amount > 0 AND amount < 10000
WINDOW last_day AS (
    PARTITION BY user_id ORDER BY event_time
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW
)
QUALIFY window_cents >= 1000000
