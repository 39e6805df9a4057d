SELECT session_id,
    count(*) AS event_count,
    count(DISTINCT nullif(user_id, '')) AS user_count,
    count(DISTINCT nullif(ip_address, '')) AS address_count,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    max(risk_score) AS max_score
FROM (SELECT *, unnest(list_distinct(session_ids)) AS session_id FROM {scored_events})
WHERE session_id <> ''
GROUP BY ALL
HAVING user_count > 1 OR address_count > 1
