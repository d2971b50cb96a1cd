SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (
    SELECT 'agents' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM agents
    UNION ALL BY NAME
    SELECT 'assignments' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM assignments
    UNION ALL BY NAME
    SELECT 'bookings' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM bookings
)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
