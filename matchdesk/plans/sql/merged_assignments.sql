SELECT * FROM assignments ANTI JOIN assignment_changes USING (assignment_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at)
FROM (SELECT DISTINCT ON (assignment_id) * FROM assignment_changes ORDER BY change_id DESC)
WHERE change_type != 'delete'
