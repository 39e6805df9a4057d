WITH rules AS (
    SELECT unnest([
        'HIGH_TRANSACTION_AMOUNT', 'RESTRICTED_COUNTRY', 'REPEATED_FAILED_AUTH',
        'INTERNAL_IP_ON_TXN', 'FAILED_TRANSACTION', 'TRANSACTION_ERROR_CODE', 'ACCOUNT_LOCKED'
    ]) AS name
), tried AS (
    SELECT a.name AS rule_a, b.name AS rule_b,
        contains(reasons, a.name) AND contains(reasons, b.name) AS has_both,
        len(string_split(reasons, '; ')) AS rules_fired
    FROM rules a
    JOIN rules b ON a.name <= b.name
    LEFT JOIN {scored_events} ON contains(reasons, a.name) OR contains(reasons, b.name)
)
SELECT rule_a, rule_b,
    count(*) FILTER (has_both) AS both_count,
    count(rules_fired) AS either_count,
    count(*) FILTER (has_both AND rules_fired = if(rule_a = rule_b, 1, 2)) AS only_count,
    avg(has_both::INT) AS overlap
FROM tried
GROUP BY ALL
