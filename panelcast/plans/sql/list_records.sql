-- uses: list_calls as calls, strict_bodies
SELECT call_id, (generate_subscripts(elements, 1) - 1)::INT AS pos, unnest(elements) AS record
FROM (SELECT call_id, json_extract(body, '$[*]') AS elements FROM strict_bodies WHERE json_type(body) = 'ARRAY')
UNION ALL
SELECT call_id, -1, NULL FROM strict_bodies WHERE json_type(body) IS DISTINCT FROM 'ARRAY'
