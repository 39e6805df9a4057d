WITH hits AS (
    SELECT log_id, attempts, unnest(string_split(reasons, '; ')) AS reason
    FROM {scored_events}
    WHERE is_suspicious
)
SELECT log_id, split_part(reason, ':', 1) AS rule,
    CASE split_part(reason, ':', 1)
        WHEN 'HIGH_TRANSACTION_AMOUNT' THEN 30
        WHEN 'RESTRICTED_COUNTRY' THEN 40
        WHEN 'REPEATED_FAILED_AUTH' THEN 5 * least(attempts, 10)
        WHEN 'INTERNAL_IP_ON_TXN' THEN 10
        WHEN 'FAILED_TRANSACTION' THEN 20
        WHEN 'TRANSACTION_ERROR_CODE' THEN 15
        WHEN 'ACCOUNT_LOCKED' THEN 25
    END AS points,
    reason
FROM hits
