WITH dated AS (
    SELECT event_day, risk_level FROM {scored_events} WHERE event_day IS NOT NULL
), counted AS (
    SELECT today, level,
        (SELECT count(*) FROM dated WHERE risk_level = level AND event_day = today) AS events,
        (SELECT count(*) FROM dated WHERE risk_level = level AND today - event_day BETWEEN 1 AND 7)
            AS usual
    FROM (
        SELECT DISTINCT event_day AS today,
            unnest(['NONE', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL']) AS level
        FROM dated
    )
), shares AS (
    SELECT *,
        (events + 1) / (sum(events) OVER (PARTITION BY today) + 5) AS share,
        (usual + 1) / (sum(usual) OVER (PARTITION BY today) + 5) AS usual_share
    FROM counted
)
SELECT today AS event_day,
    sum(events)::BIGINT AS event_count,
    sum(usual)::BIGINT AS baseline_events,
    sum((share - usual_share) * (ln(share) - ln(usual_share))) AS drift
FROM shares
GROUP BY today
HAVING baseline_events > 0
