SELECT ip_address,
    time_bucket(INTERVAL 5 MINUTES, event_time) - to_minutes(earlier) AS window_start,
    count(*) AS failures,
    min(event_time) AS first_failure,
    max(event_time) AS last_failure
FROM (SELECT *, unnest([0, 5]) AS earlier FROM {scored_events})
WHERE is_failed_auth AND event_time IS NOT NULL AND ip_address <> ''
GROUP BY ALL
HAVING failures >= 3
