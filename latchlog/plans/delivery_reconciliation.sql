WITH acknowledged AS (
    SELECT seq_no, sent_at FROM put_receipts WHERE seq_no IS NOT NULL AND error_code IS NULL
)
SELECT seq_no, 'lost' AS finding, make_timestamp(epoch_us(min(sent_at))) AS seen_at
FROM acknowledged
WHERE seq_no NOT IN (SELECT seq_no FROM auth_stream)
GROUP BY seq_no
UNION ALL
SELECT seq_no, 'unacknowledged', make_timestamp(epoch_us(arrived_at))
FROM auth_stream
WHERE seq_no NOT IN (SELECT seq_no FROM acknowledged)
