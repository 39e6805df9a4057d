WITH inputs AS (
    SELECT DISTINCT
        * REPLACE (
            upper(coalesce(auth_status, 'UNKNOWN')) AS auth_status,
            make_timestamp(epoch_us(event_time)) AS event_time
        ),
        upper(coalesce(country, '')) AS land,
        coalesce(contains(event_type, 'TXN'), false) AS is_txn,
        CASE WHEN isfinite(amount) THEN amount ELSE 0 END AS sum_paid,
        coalesce(failed_attempts, 0) AS attempts,
        coalesce(error_msg_id, 0) AS error_no
    FROM auth_events
), fired AS (
    SELECT *,
        sum_paid >= 10000 AS high_amount,
        land <> '' AND contains('NK,IR,CU', land) AS restricted,
        attempts >= 3 AS repeated,
        is_txn AND regexp_matches(
            coalesce(ip_address, ''), '^(10\.|192\.168\.|172\.(1[6-9]\.|2|3[01]\.))'
        ) AS internal,
        is_txn AND auth_status = 'FAILED' AS failed_txn,
        error_no >= 1200 AS txn_error,
        auth_status = 'LOCKED' AS locked_out
    FROM inputs
), scored AS (
    SELECT *,
        CAST(
            30 * high_amount::INT + 40 * restricted::INT + if(repeated, 5 * least(attempts, 10), 0)
            + 10 * internal::INT + 20 * failed_txn::INT + 15 * txn_error::INT + 25 * locked_out::INT
            AS INT
        ) AS risk_score
    FROM fired
)
SELECT *,
    event_time::DATE AS event_day,
    auth_status IN ('FAILED', 'LOCKED') OR repeated OR error_no BETWEEN 1101 AND 1104
        AS is_failed_auth,
    risk_score > 0 AS is_suspicious,
    CASE WHEN risk_score >= 70 THEN 'CRITICAL' WHEN risk_score >= 40 THEN 'HIGH'
         WHEN risk_score >= 20 THEN 'MEDIUM' WHEN risk_score > 0 THEN 'LOW' ELSE 'NONE'
    END AS risk_level,
    concat_ws('; ',
        CASE WHEN high_amount THEN 'HIGH_TRANSACTION_AMOUNT:' || CASE
            WHEN sum_paid < 1e7 THEN sum_paid::VARCHAR
            ELSE regexp_replace(
                rtrim(replace(split_part(sum_paid::VARCHAR, 'e', 1), '.', ''), '0') || '0',
                '^(.)(0|.*[^0])0?$', '\1.\2'
            ) || 'E' || split_part(printf('%.17e', sum_paid), 'e+', 2)::INT
        END END,
        CASE WHEN restricted THEN 'RESTRICTED_COUNTRY:' || land END,
        CASE WHEN repeated THEN 'REPEATED_FAILED_AUTH:' || attempts END,
        CASE WHEN internal THEN 'INTERNAL_IP_ON_TXN:' || ip_address END,
        CASE WHEN failed_txn THEN 'FAILED_TRANSACTION' END,
        CASE WHEN txn_error THEN 'TRANSACTION_ERROR_CODE:' || error_no END,
        CASE WHEN locked_out THEN 'ACCOUNT_LOCKED' END
    ) AS reasons
FROM scored
