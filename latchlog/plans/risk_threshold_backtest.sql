WITH labelled AS (
    SELECT risk_score, label FROM {scored_events} LEFT JOIN {fraud_labels} USING (log_id)
), counted AS (
    SELECT threshold,
        (SELECT count(*) FROM labelled WHERE risk_score >= threshold) AS flagged,
        (SELECT count(*) FROM labelled WHERE risk_score >= threshold AND label) AS true_positives,
        (SELECT count(*) FROM labelled WHERE risk_score >= threshold AND NOT label)
            AS false_positives,
        (SELECT count(*) FROM labelled WHERE risk_score < threshold AND label) AS false_negatives
    FROM (SELECT DISTINCT risk_score AS threshold FROM labelled)
)
SELECT *,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM counted
