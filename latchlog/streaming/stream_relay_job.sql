SELECT seq_no, partition_key,
    row_number() OVER (PARTITION BY partition_key ORDER BY seq_no) AS key_position,
    payload
FROM message_stream
WHERE payload IS NOT NULL
