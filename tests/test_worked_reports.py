"""Test reports on small datasets with hand-calculated expected results."""

from __future__ import annotations

from panelcast.plans import sales_analysis
from tests.tables import date_of, retail_week_key, write_history


def test_weekend_lift_is_ratio_of_weekend_to_weekday_mean_sales(spark, tmp_path):
    data_dir = write_history(tmp_path, {("CA_1", "tea"): [6, 6, 2, 2, 2, 2, 2] * 6})
    weekend = (
        sales_analysis.calendar_effects(spark, data_dir)
        .where("flag = 'is_weekend'")
        .first()
    )
    assert weekend[3:] == (4, 10, 6.0, 2.0, 3.0)


def test_week_with_missing_price_has_units_but_no_revenue(spark, tmp_path):
    sales = {
        ("CA_1", "tea"): [1, 2, None, -1, 0, 0, 4] + [1] * 7,
        ("TX_2", "tea"): [1] * 14,
    }
    data_dir = write_history(
        tmp_path, sales, [("CA_1", "tea", retail_week_key(1), 2.5)] * 2
    )
    weekly_df = (
        sales_analysis.weekly_sales_rollup(spark, data_dir)
        .where("level = 'total'")
        .orderBy("week_start")
    )
    assert [week[3:] for week in weekly_df.collect()] == [
        (date_of(1), 13, 15.0, 7, 1),
        (date_of(8), 14, 0.0, 14, 0),
    ]


def test_detects_price_cut_lift_and_subsequent_stockout(spark, tmp_path):
    prices = [
        ("CA_1", "tea", retail_week_key(1), 4.0),
        ("CA_1", "tea", retail_week_key(50), 3.0),
    ]
    data_dir = write_history(
        tmp_path, {("CA_1", "tea"): [2] * 49 + [6] * 7 + [0] * 28}, prices
    )
    assert sales_analysis.price_change_response(spark, data_dir).first()[2:] == (
        date_of(50),
        4.0,
        3.0,
        2.0,
        6.0,
        3.0,
    )
    assert sales_analysis.zero_sales_runs(spark, data_dir).first()[2:] == (
        date_of(57),
        date_of(84),
        28,
        3.0,
        True,
    )
