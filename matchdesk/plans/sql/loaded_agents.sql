SELECT
    fields[1]::BIGINT AS agent_id, fields[2] AS first_name, fields[3] AS last_name, fields[4] AS email,
    fields[5] AS job_title, fields[6] AS department_name, fields[7] AS manager_name, fields[8] AS license_number,
    fields[9]::INT AS years_of_service, fields[10]::DOUBLE AS rating
FROM {{screened_tuples}}
WHERE target_table = 'agents' AND reason IS NULL
