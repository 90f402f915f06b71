-- uses: single_calls as calls
-- DuckDB's parser also takes trailing commas, NaN and Infinity, so these are looked for outside strings.
SELECT call_id, CASE
    WHEN json_valid(body)
     AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN body
END::JSON AS body
FROM calls
