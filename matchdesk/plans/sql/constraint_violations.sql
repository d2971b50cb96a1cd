WITH rules (target_table, rule, column_name, field_no, max_length) AS (
    VALUES ('agents', 'null_key', 'agent_id', 1, NULL), ('agents', 'duplicate_key', 'agent_id', 1, NULL),
        ('agents', 'too_long', 'first_name', 2, 50), ('agents', 'too_long', 'last_name', 3, 50),
        ('agents', 'too_long', 'email', 4, 100), ('agents', 'too_long', 'job_title', 5, 50),
        ('agents', 'too_long', 'department_name', 6, 50), ('agents', 'too_long', 'manager_name', 7, 100),
        ('agents', 'too_long', 'license_number', 8, 20),
        ('assignments', 'null_key', 'assignment_id', 1, NULL),
        ('assignments', 'duplicate_key', 'assignment_id', 1, NULL),
        ('assignments', 'too_long', 'customer_name', 3, 100),
        ('assignments', 'too_long', 'communication_method', 4, 20),
        ('assignments', 'too_long', 'lead_source', 5, 20)
)
SELECT
    target_table, rule, column_name,
    CASE rule
        WHEN 'null_key' THEN count(line_id) - count(fields[1])
        WHEN 'duplicate_key' THEN count(fields[1]) - count(DISTINCT fields[1]::BIGINT)
        ELSE count(*) FILTER (length(fields[field_no]) > max_length)
    END AS violations
FROM rules
LEFT JOIN (FROM {{screened_tuples}} WHERE flaw IS NULL OR flaw IN ('null_key', 'too_long')) USING (target_table)
GROUP BY target_table, rule, column_name
