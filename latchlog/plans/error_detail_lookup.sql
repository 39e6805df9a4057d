SELECT log_id, error_msg_id, detail AS error_detail,
    CASE WHEN coalesce(error_msg_id, 0) = 0 THEN 'no_error'
         WHEN code IS NULL THEN 'unknown' ELSE 'known'
    END AS outcome
FROM (SELECT DISTINCT * FROM auth_events)
LEFT JOIN error_codes ON code = nullif(error_msg_id, 0)
