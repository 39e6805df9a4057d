WITH heard AS (
    SELECT DISTINCT hostname, make_timestamp(epoch_us(event_time)) AS last_heard
    FROM auth_events
    WHERE hostname <> '' AND event_time IS NOT NULL
)
SELECT *, lead(last_heard) OVER (PARTITION BY hostname ORDER BY last_heard) AS heard_again
FROM heard
QUALIFY coalesce(heard_again, max(last_heard) OVER ()) > last_heard + INTERVAL 1 HOUR
