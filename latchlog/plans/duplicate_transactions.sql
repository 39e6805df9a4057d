WITH attempts AS (
    SELECT * FROM {scored_events}
    WHERE is_txn AND event_time IS NOT NULL AND user_id <> '' AND sum_paid > 0
)
SELECT again.log_id, again.user_id, again.amount, original.log_id AS original_log_id,
    CASE WHEN again.auth_status = 'SUCCESS' THEN 'charged_again'
         WHEN again.error_no = 1203 THEN 'stopped' ELSE 'other'
    END AS outcome
FROM attempts again
JOIN attempts original USING (user_id, amount)
WHERE original.auth_status = 'SUCCESS'
    AND (original.event_time, original.log_id) < (again.event_time, again.log_id)
    AND again.event_time <= original.event_time + INTERVAL 60 SECONDS
QUALIFY row_number() OVER (
    PARTITION BY again.log_id ORDER BY original.event_time DESC, original.log_id DESC
) = 1
