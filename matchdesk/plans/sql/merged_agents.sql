SELECT * FROM agents ANTI JOIN agent_changes USING (agent_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at)
FROM (SELECT DISTINCT ON (agent_id) * FROM agent_changes ORDER BY change_id DESC)
WHERE change_type != 'delete'
