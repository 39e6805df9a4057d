SELECT ['batch', 'run', 'total'][1 + grouping(run_id) + grouping(batch_no)] AS grain,
    run_id, batch_no,
    count(*) AS attempted,
    count(*) - count(error_code) AS sent,
    count(error_code) AS failed,
    min(record_no) AS first_record_no,
    max(record_no) AS last_record_no
FROM (SELECT DISTINCT * FROM put_receipts)
GROUP BY ROLLUP (run_id, batch_no)
