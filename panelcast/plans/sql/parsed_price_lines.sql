WITH lines AS (
    SELECT DISTINCT file_id, line_no, delivered_at, regexp_replace(line_text, '\r$', '') AS text
    FROM price_lines
    WHERE line_no > 1
), fields AS (
    SELECT *, regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),){4}') AS is_legal,
           [trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS v
    FROM lines
    WHERE trim(text, ' ') <> ''
), checked AS (
    SELECT *, CASE WHEN NOT is_legal THEN 'fields'
                   WHEN v[1] = '' OR v[2] = '' THEN 'key'
                   WHEN NOT regexp_full_match(v[3], '[0-9]{1,18}') THEN 'week'
                   WHEN NOT regexp_full_match(v[4], '([0-9]+(\.[0-9]+)?)?') THEN 'price'
              END AS error,
           CASE WHEN error IS NULL THEN v END AS good
    FROM fields
)
SELECT file_id, line_no, delivered_at, good[1] AS store_id, good[2] AS item_id, good[3]::BIGINT AS wm_yr_wk,
       nullif(good[4], '')::DOUBLE AS sell_price, error
FROM checked
