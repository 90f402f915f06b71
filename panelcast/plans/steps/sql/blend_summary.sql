-- uses: naive_blend_backtest
SELECT *, (mape_level - mape_blend) / nullif(mape_level, 0) * 100 AS improvement_pct
FROM (SELECT count(*) AS n_series, avg(COLUMNS('^mape_')) FROM naive_blend_backtest)
