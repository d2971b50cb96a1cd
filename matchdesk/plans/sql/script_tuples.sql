-- A line is well formed if, with each value replaced by a quote and blanks removed, it is a list of quotes.
WITH grammar AS (SELECT $$(?:'[^']*')+|(?i:null)|-?[0-9]+(?:\.[0-9]+)?$$ AS a_value)
SELECT
    *,
    CASE WHEN regexp_full_match(outline, $$\('(,')*\)[,;]?$$)
        AND len(tokens) = length(outline) - length(replace(outline, '''', ''))
    THEN [
        CASE WHEN token[1] = '''' THEN replace(token[2:-2], '''''', '''') WHEN upper(token) != 'NULL' THEN token END
        FOR token IN tokens
    ] END AS fields
FROM (
    SELECT
        *,
        regexp_extract_all(line_text, (FROM grammar)) AS tokens,
        regexp_replace(regexp_replace(line_text, (FROM grammar), '''', 'g'), '[ \t\r]', '', 'g') AS outline
    FROM script_lines
    WHERE regexp_matches(line_text, '^[ \t\r]*\(')
)
