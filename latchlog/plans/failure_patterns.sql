WITH scored AS {scored_events}, patterns AS (
    SELECT DISTINCT log_id, is_failed_auth,
        if(fixed & 1 > 0, nullif(hostname, ''), NULL) AS hostname,
        if(fixed & 2 > 0, nullif(jvm_id, ''), NULL) AS jvm_id,
        if(fixed & 4 > 0, nullif(event_type, ''), NULL) AS event_type,
        if(fixed & 8 > 0, nullif(country, ''), NULL) AS country,
        if(fixed & 16 > 0, nullif(app_url, ''), NULL) AS app_url,
        if(fixed & 32 > 0, nullif(ip_address, ''), NULL) AS ip_address
    FROM (SELECT *, unnest(range(1, 64)) AS fixed FROM scored)
)
SELECT hostname, jvm_id, event_type, country, app_url, ip_address,
    count(*) FILTER (is_failed_auth) AS failed_events,
    count(*) AS event_count,
    avg(is_failed_auth::INT) AS failure_rate
FROM patterns
WHERE coalesce(hostname, jvm_id, event_type, country, app_url, ip_address) IS NOT NULL
GROUP BY ALL
HAVING failed_events >= 5
    AND 100 * failed_events >= (SELECT count(*) FROM scored WHERE is_failed_auth)
