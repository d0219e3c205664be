-- The rows of raw with doc, their src if it is a strict JSON object. DuckDB's own parser allows
-- trailing commas and non-finite numbers, so those are looked for outside the strings.
SELECT *,
    CASE WHEN json_valid(src)
        AND regexp_matches(src, '^\s*\{')
        AND NOT regexp_matches(
            regexp_replace(src, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN try_cast(src AS JSON) END AS doc
FROM raw
