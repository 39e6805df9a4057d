WITH delays AS (
    SELECT hostname, event_day,
        floor((epoch_us(producer_meta.sent_at) - epoch_us(event_time)) / 1000)::BIGINT AS delay
    FROM {scored_events}
    WHERE hostname <> '' AND delay IS NOT NULL
)
SELECT hostname, event_day,
    count(*) AS event_count,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_ms,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_ms,
    max(delay) AS max_ms,
    count(*) FILTER (delay > 5000) AS late_events,
    count(*) FILTER (delay < 0) AS early_events
FROM delays
GROUP BY hostname, event_day
