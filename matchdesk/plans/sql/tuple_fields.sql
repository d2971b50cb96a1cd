SELECT
    line_id, generate_subscripts(fields, 1)::INT AS field_no, target_table, unnest(fields) AS field_value,
    true AS well_formed
FROM {{script_tuples}}
UNION ALL
SELECT line_id, 0, target_table, NULL, false FROM {{script_tuples}} WHERE fields IS NULL
