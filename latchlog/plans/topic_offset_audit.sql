WITH compared AS (
    SELECT *,
        coalesce(offset_no - lag(offset_no) OVER in_order - 1, 0) AS skipped,
        produced_at < lag(produced_at) OVER in_order AS reversed,
        offset_no > min(offset_no) OVER alike AS resent
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no),
        alike AS (PARTITION BY topic, partition_no, produced_at, msg_key, msg_value)
)
SELECT topic, partition_no,
    count(*) AS message_count,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset,
    count(*) FILTER (skipped > 0) AS gaps,
    max(skipped) AS largest_gap,
    max(offset_no) - min(offset_no) + 1 - count(*) AS missing_offsets,
    count(*) FILTER (reversed) AS time_reversals,
    count(*) FILTER (resent) AS resends
FROM compared
GROUP BY ALL
