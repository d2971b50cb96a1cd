SELECT * RENAME (view_name AS object_name) FROM {{stats_view_summaries}}
UNION ALL SELECT 'agents', count(*), NULL, NULL, NULL FROM agents
UNION ALL SELECT 'assignments', count(*), NULL, NULL, NULL FROM assignments
UNION ALL SELECT 'bookings', count(*), NULL, NULL, NULL FROM bookings
