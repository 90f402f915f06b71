-- uses: naive_blend_backtest
SELECT store_id, (avg(mape_level) - avg(mape_blend)) / nullif(avg(mape_level), 0) * 100 AS improvement_pct
FROM naive_blend_backtest
GROUP BY store_id
