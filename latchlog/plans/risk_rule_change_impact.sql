WITH rescored AS (
    SELECT risk_level AS old_level, risk_score AS old_score,
        risk_score
        - 40 * (restricted AND land NOT IN ('NK', 'IR', 'CU'))::INT
        - 10 * (internal AND starts_with(ip_address, '172.2')
                AND NOT regexp_matches(ip_address, '^172\.2[0-9]\.'))::INT
        - 15 * (error_no > 1299)::INT AS new_score
    FROM {scored_events}
)
SELECT old_level,
    CASE WHEN new_score >= 70 THEN 'CRITICAL' WHEN new_score >= 40 THEN 'HIGH'
         WHEN new_score >= 20 THEN 'MEDIUM' WHEN new_score > 0 THEN 'LOW' ELSE 'NONE'
    END AS new_level,
    count(*) AS event_count,
    count(*) FILTER (new_score <> old_score) AS changed_events,
    sum(new_score - old_score)::BIGINT AS score_change
FROM rescored
GROUP BY ALL
