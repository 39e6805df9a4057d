SELECT log_id,
    coalesce(((producer_meta.record_no % 100 + 100) % 100)::VARCHAR, 'default-partition')
        AS partition_key,
    right(log_id, 2) NOT IN ('00', '50') AS accepted
FROM auth_events
