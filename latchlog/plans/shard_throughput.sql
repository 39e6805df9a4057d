WITH records AS (
    SELECT feed, shard_id, partition_key, coalesce(strlen(payload), 0) AS bytes,
        date_trunc('hour', make_timestamp(epoch_us(arrived_at))) AS hour_start,
        date_trunc('second', make_timestamp(epoch_us(arrived_at))) AS second_start
    FROM (
        SELECT 'auth' AS feed, * FROM auth_stream UNION ALL SELECT 'session', * FROM session_stream
    )
), measured AS (
    SELECT *,
        sum(bytes) OVER (PARTITION BY feed, shard_id, second_start) AS second_bytes,
        count(*) OVER (PARTITION BY feed, shard_id, hour_start, partition_key) AS key_records,
        count(*) OVER (PARTITION BY feed, hour_start) AS feed_records
    FROM records
)
SELECT feed, shard_id, hour_start,
    count(*) AS record_count,
    sum(bytes)::BIGINT AS payload_bytes,
    max(second_bytes)::BIGINT AS peak_second_bytes,
    count(*) / max(feed_records) AS record_share,
    first(partition_key ORDER BY key_records DESC, partition_key) AS top_key,
    max(key_records) AS top_key_records
FROM measured
GROUP BY ALL
