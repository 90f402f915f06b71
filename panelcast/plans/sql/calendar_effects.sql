-- uses: active_matrix_rows
SELECT state_id, dept_id, flag, count(*) FILTER (v <> 0) AS n_on, count(*) FILTER (v = 0) AS n_off,
       avg(sales) FILTER (v <> 0) AS mean_on, avg(sales) FILTER (v = 0) AS mean_off,
       mean_on / nullif(mean_off, 0) AS lift
FROM (
    SELECT state_id, dept_id, sales, unnest(['is_weekend', 'has_event', 'snap_flag']) AS flag,
           unnest([is_weekend, has_event, snap_flag]) AS v
    FROM active_matrix_rows
)
GROUP BY state_id, dept_id, flag
