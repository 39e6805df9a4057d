WITH marked AS (
    SELECT *,
        max(offset_no) FILTER (epoch_us(produced_at) < epoch_us(TIMESTAMP '2026-01-01'))
            OVER (PARTITION BY topic, partition_no) AS start_after
    FROM topic_messages
)
SELECT topic, partition_no, start_after,
    count(*) FILTER (is_read) AS consumed,
    coalesce(sum(octet_length(msg_value)) FILTER (is_read), 0)::BIGINT AS value_bytes,
    max(offset_no) FILTER (is_read) AS last_offset
FROM (SELECT *, coalesce(offset_no > start_after, true) AS is_read FROM marked)
GROUP BY ALL
