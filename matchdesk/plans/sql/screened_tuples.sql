-- Every tuple line with the reason why it does not load, or null. A number in a layout is a text limit.
WITH
    layouts (target_table, kinds) AS (
        VALUES ('agents', ['key', '50', '50', '100', '50', '50', '100', '20', 'int', 'double']),
            ('assignments', ['key', 'id', '100', '20', '20', 'time']),
            ('bookings', ['id', 'id', 'text', 'text', 'text', 'text', 'money', 'time'])
    ),
    tuples AS (FROM {{script_tuples}} LEFT JOIN layouts USING (target_table)),
    flaws AS (
        SELECT
            line_id,
            bool_or(field IS NOT NULL AND (
                CASE
                    WHEN kind IN ('key', 'id') THEN field ~ '^-?[0-9]+$' AND try_cast(field AS BIGINT) IS NOT NULL
                    WHEN kind = 'int' THEN field ~ '^-?[0-9]+$' AND try_cast(field AS INT) IS NOT NULL
                    WHEN kind = 'double' THEN field ~ '^-?[0-9]+(\.[0-9]+)?$' AND isfinite(try_cast(field AS DOUBLE))
                    WHEN kind = 'money'
                        THEN field ~ '^-?[0-9]+(\.[0-9]+)?$' AND abs(try_cast(field AS DECIMAL(20, 2))) < 1e10
                    WHEN kind = 'time'
                        THEN field ~ '^[1-9][0-9]{3}-.*'
                        AND strftime(try_cast(field AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = field
                    ELSE true
                END
            ) IS NOT TRUE) AS bad_type,
            bool_or(kind = 'key' AND field IS NULL) AS null_key,
            bool_or(length(field) > try_cast(kind AS INT)) AS too_long
        FROM (SELECT line_id, unnest(fields) AS field, unnest(kinds) AS kind FROM tuples)
        GROUP BY line_id
    ),
    checked AS (
        SELECT
            *,
            CASE
                WHEN kinds IS NULL THEN 'unknown_table'
                WHEN fields IS NULL THEN 'malformed'
                WHEN len(fields) != len(kinds) THEN 'field_count'
                WHEN bad_type THEN 'bad_type'
                WHEN null_key THEN 'null_key'
                WHEN too_long THEN 'too_long'
            END AS flaw
        FROM tuples LEFT JOIN flaws USING (line_id)
    )
SELECT
    *,
    CASE
        WHEN flaw IS NOT NULL OR kinds[1] != 'key' THEN flaw
        WHEN line_id > min(line_id) OVER (PARTITION BY target_table, flaw, try_cast(fields[1] AS BIGINT))
            THEN 'duplicate_key'
    END AS reason
FROM checked
