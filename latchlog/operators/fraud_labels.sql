SELECT log_id, is_fraud AS label
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY reviewed_at DESC, review_id DESC) = 1
