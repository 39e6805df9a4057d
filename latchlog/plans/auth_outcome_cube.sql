SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(event_day) = 0, 'event_day', NULL),
        if(grouping(hostname) = 0, 'hostname', NULL),
        if(grouping(event_type) = 0, 'event_type', NULL),
        if(grouping(country) = 0, 'country', NULL)
    ), ''), 'all') AS grouped_by,
    event_day, hostname, event_type, country,
    count(*) AS event_count,
    count(*) FILTER (is_failed_auth) AS failed_events,
    count(*) FILTER (is_suspicious) AS suspicious_events,
    count(DISTINCT nullif(user_id, '')) AS user_count,
    avg(risk_score) AS mean_score
FROM (SELECT * REPLACE (upper(country) AS country) FROM {scored_events})
GROUP BY CUBE (event_day, hostname, event_type, country)
HAVING count(*) > 0
