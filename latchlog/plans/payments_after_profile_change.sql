WITH successes AS (
    SELECT *, contains(event_type, 'PROFILE') AS is_change
    FROM {scored_events}
    WHERE auth_status = 'SUCCESS' AND event_time IS NOT NULL AND user_id <> ''
)
SELECT payment.log_id, user_id, payment.amount, change.log_id AS change_log_id,
    (epoch_us(payment.event_time) - epoch_us(change.event_time)) // 1000 AS gap_ms
FROM successes payment
JOIN successes change USING (user_id)
WHERE payment.is_txn AND payment.sum_paid > 0 AND NOT payment.is_change AND change.is_change
    AND (change.event_time, change.log_id) < (payment.event_time, payment.log_id)
    AND payment.event_time <= change.event_time + INTERVAL 30 MINUTES
QUALIFY row_number() OVER (
    PARTITION BY payment.log_id ORDER BY change.event_time DESC, change.log_id DESC
) = 1
