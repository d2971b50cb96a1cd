SELECT
    fields[1]::BIGINT AS assignment_id, fields[2]::BIGINT AS agent_id, fields[3] AS customer_name,
    fields[4] AS communication_method, fields[5] AS lead_source, fields[6]::TIMESTAMP AS assigned_at
FROM {{screened_tuples}}
WHERE target_table = 'assignments' AND reason IS NULL
