SELECT DISTINCT user_id, ip_address
FROM auth_events
WHERE upper(auth_status) = 'SUCCESS' AND user_id <> '' AND ip_address <> ''
