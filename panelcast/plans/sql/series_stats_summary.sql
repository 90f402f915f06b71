-- uses: series_stats
SELECT statistic, count(v) AS n, round_even(avg(v), 2) AS mean, round_even(stddev_samp(v), 2) AS std,
       round_even(min(v), 2) AS minimum, round_even(quantile_cont(v, 0.25), 2) AS q25,
       round_even(quantile_cont(v, 0.5), 2) AS q50, round_even(quantile_cont(v, 0.75), 2) AS q75,
       round_even(max(v), 2) AS maximum
FROM (
    SELECT unnest(['mean_sales', 'total_sales', 'n_sales', 'zero_pct']) AS statistic,
           unnest([mean_sales, total_sales, n_sales, zero_pct]) AS v
    FROM series_stats
)
GROUP BY statistic
