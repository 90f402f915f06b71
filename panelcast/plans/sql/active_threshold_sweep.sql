-- uses: series_stats
SELECT store_id, threshold_pct, count(*) AS n_series, count(*) FILTER (is_kept) AS n_kept,
       coalesce(sum(n_rows) FILTER (is_kept), 0)::BIGINT AS rows_kept,
       coalesce(sum(total_sales) FILTER (is_kept), 0)::BIGINT AS units_kept
FROM (
    SELECT *, pct::INT AS threshold_pct, 100 * round(zero_pct * n_rows) < pct * n_rows AS is_kept
    FROM series_stats, range(10, 101, 10) limits(pct)
)
GROUP BY ALL
