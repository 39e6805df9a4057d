WITH hourly AS (
    SELECT hostname, date_trunc('hour', event_time) AS hour_start,
        count(*) AS event_count,
        count(*) FILTER (is_failed_auth) AS failed_events
    FROM {scored_events}
    WHERE event_time IS NOT NULL AND hostname <> ''
    GROUP BY ALL
), compared AS (
    SELECT present.*,
        sum(past.event_count)::BIGINT AS baseline_events,
        sum(past.failed_events)::BIGINT AS baseline_failed
    FROM hourly present
    JOIN hourly past ON past.hostname = present.hostname AND past.hour_start < present.hour_start
        AND past.hour_start >= present.hour_start - INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT * FROM compared
WHERE failed_events >= 5 AND 2 * failed_events * baseline_events > 3 * baseline_failed * event_count
