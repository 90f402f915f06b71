-- uses: single_records as records, feature_names
WITH fields AS (
    SELECT call_id, pos, name, json_type(content) AS kind, content ->> '$' AS text
    FROM (
        SELECT call_id, pos, unnest(json_keys(record)) AS name, unnest(json_extract(record, '$.*')) AS content,
               generate_subscripts(json_keys(record), 1) AS nth
        FROM records
        WHERE json_type(record) = 'OBJECT'
    )
    QUALIFY nth = max(nth) OVER (PARTITION BY call_id, pos, name)
), numbers AS (
    SELECT wanted.call_id, wanted.pos, feature, place, place BETWEEN 8 AND 15 AS is_whole,
           CASE WHEN kind = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN text = 'NaN' AND NOT is_whole THEN 0
                WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(text AS DOUBLE)
           END AS number,
           coalesce(isfinite(number) AND (NOT is_whole OR number = floor(number)), false) AS passes
    FROM (SELECT call_id, pos, feature, place FROM records, feature_names) wanted
    LEFT JOIN fields ON fields.call_id = wanted.call_id AND fields.pos = wanted.pos AND name = feature
), vectors AS (
    SELECT call_id, pos, list(number ORDER BY place) AS vector,
           string_agg(feature, ',' ORDER BY place) FILTER (NOT passes) AS failures
    FROM numbers
    GROUP BY ALL
)
SELECT call_id, pos, text AS item_id,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            ELSE nullif(concat_ws(',', CASE WHEN text IS NULL THEN 'item_id' END, failures), '')
       END AS error,
       CASE WHEN error IS NULL THEN vector END AS features
FROM records
JOIN vectors USING (call_id, pos)
LEFT JOIN (FROM fields WHERE name = 'item_id' AND kind = 'VARCHAR') USING (call_id, pos)
