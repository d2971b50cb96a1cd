SELECT line_id, script_name, target_table, reason, line_text FROM {{screened_tuples}} WHERE reason IS NOT NULL
