-- uses: naive_blend_backtest
SELECT store_id, item_id, n_scored, mape_level FROM naive_blend_backtest
