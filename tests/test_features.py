"""Check features and train/test splits against hand-computed cases, and verify their query plans."""

from __future__ import annotations

import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelcast import runtime, schemas
from panelcast.datasets import load_histories
from panelcast.functions.calendar import calendar_features
from panelcast.functions.holidays import holiday_name
from panelcast.functions.numbers import floor_at_zero, clip_and_round_prediction
from panelcast.operators.features import add_features, drop_warm_up
from panelcast.operators.histories import Histories
from panelcast.plans import backtests, forecasting, profiling, sales_analysis
from panelcast.plans.steps import scores
from panelcast.plans.steps.features import day_of_week, lag_features, price_change
from panelcast.plans.steps.panel import join_prices, unpivot_days
from panelcast.sources.tables import read_input, read_wide_sales
from tests.comparing import assert_same_rows
from tests.tables import date_of, write_history


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_rolling_std_is_numerically_stable_with_large_values(spark, tmp_path):
    sales = {
        ("CA_1", "high"): [10**12 + day % 2 for day in range(30)],
        ("CA_1", "typo"): [10**15] + [0, 1] * 14 + [0],
    }
    features_df = (
        load_histories(spark, write_history(tmp_path, sales))
        .features()
        .where("d = 'd_30'")
    )
    assert [row.rolling_std_28 for row in features_df.collect()] == pytest.approx(
        [(7 / 27) ** 0.5] * 2, abs=1e-15
    )


def test_wide_and_long_tables_give_identical_features(spark, awkward_dir):
    histories = load_histories(spark, awkward_dir)
    panel_features_df = drop_warm_up(
        add_features(histories.panel().repartition(5))
    ).select(schemas.FEATURE_TABLE.names)
    assert_same_rows(histories.features(), panel_features_df, tolerance=0)


def test_unordered_and_non_contiguous_day_columns_resolve_by_name(spark, awkward_dir):
    wide_df = read_wide_sales(spark, awkward_dir).selectExpr(
        "d_12", *schemas.ID_COLUMNS, "d_9", "d_10", "1 AS d_x"
    )
    tables = (
        read_input(spark, awkward_dir, name)
        for name in ("retail_calendar", "sell_prices")
    )
    expected_df = (
        load_histories(spark, awkward_dir).panel().where("d IN ('d_9', 'd_10', 'd_12')")
    )
    assert_same_rows(Histories.from_tables(wide_df, *tables).panel(), expected_df)


def test_day_column_missing_from_calendar_raises(spark, awkward_dir):
    calendar_df = read_input(spark, awkward_dir, "retail_calendar").where("d <> 'd_7'")
    with pytest.raises(ValueError, match="d_7"):
        Histories.from_tables(read_wide_sales(spark, awkward_dir), calendar_df)


def test_series_at_zero_pct_threshold_is_inactive(spark, awkward_dir):
    stats = (
        profiling.series_stats(spark, awkward_dir)
        .where("item_id = 'on the limit'")
        .first()
    )
    assert (stats.zero_pct, stats.active) == (0.7, False)


def test_calendar_features_handle_iso_weeks_at_year_boundaries(spark):
    dates_df = spark.createDataFrame(
        [(dt.date(2016, 1, 2),), (dt.date(2014, 12, 29),)], "date date"
    )
    features_df = dates_df.withColumn("event_name_1", F.lit(None)).withColumns(
        calendar_features()
    )
    actual = features_df.select(
        "day_of_week", "week_of_year", "year", "is_weekend"
    ).collect()
    assert actual == [(5, 53, 2016, 1), (0, 1, 2014, 0)]


def test_holidays_are_observed_on_the_nearest_weekday(spark):
    expected = {
        "2015-05-25": "memorial",
        "2015-07-03": "independence",
        "2015-07-04": "independence",
        "2015-11-26": "thanksgiving",
        "2020-06-19": None,
        "2021-12-31": "new_year",
        "2022-12-26": "christmas",
    }
    dates_df = spark.createDataFrame(
        [(date_str,) for date_str in expected], "text string"
    ).withColumn("date", F.to_date("text"))
    assert dict(dates_df.select("text", holiday_name("date")).collect()) == expected


def test_predictions_are_clipped_at_zero_and_rounded_half_to_even(spark):
    df = spark.createDataFrame(
        [(-0.4,), (0.125,), (0.375,), (1.006,), (None,)], "x double"
    )
    assert df.select(clip_and_round_prediction("x"), floor_at_zero("x")).collect() == [
        (0.0, 0.0),
        (0.12, 0.125),
        (0.38, 0.375),
        (1.01, 1.006),
        (None, None),
    ]


def test_walk_forward_writes_overlapping_folds_for_100_dates(spark, tmp_path):
    data_dir = write_history(tmp_path, {("CA_1", "tea"): [1] * 128})
    folds = backtests.walk_forward_folds(
        spark, data_dir, output=str(tmp_path / "folds")
    ).collect()
    assert [(fold.train_end, fold.test_end) for fold in folds] == [
        (date_of(29 + train_end), date_of(29 + test_end))
        for train_end, test_end in [(25, 53), (50, 78), (75, 99)]
    ]
    written_counts_df = (
        spark.read.parquet(str(tmp_path / "folds"))
        .groupBy("fold")
        .pivot("role", ["train", "test"])
        .count()
    )
    assert sorted(written_counts_df.collect()) == [
        (fold.fold, fold.n_train, fold.n_test) for fold in folds
    ]


def test_walk_forward_raises_on_too_few_dates(spark, tmp_path):
    with pytest.raises(ValueError, match="too few dates"):
        backtests.walk_forward_folds(
            spark, write_history(tmp_path, {("CA_1", "tea"): [1] * 32})
        )


def test_written_test_split_matches_evaluation_holdout(spark, awkward_dir, tmp_path):
    backtests.holdout_split(spark, awkward_dir, output=str(tmp_path / "split"))
    expected_df = load_histories(spark, awkward_dir).holdout()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "split/role=test")).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_zero_horizon_returns_only_history(spark, awkward_dir):
    assert forecasting.future_frame(spark, awkward_dir, horizon=0).select(
        "horizon"
    ).distinct().collect() == [(0,)]


def test_feature_matrix_shuffles_only_for_series_price_join(spark, awkward_dir, capsys):
    matrix_df = load_histories(spark, awkward_dir).active().matrix()
    plan = get_query_plan(
        matrix_df.groupBy(schemas.SERIES_KEYS).max(*schemas.FEATURES), capsys
    )
    above_join, _, below_join = plan.partition("SortMergeJoin")
    assert (
        "Exchange" not in above_join and "Window" not in plan and "Python" not in plan
    )
    assert below_join.count("Exchange hashpartitioning") == 2


def test_store_filter_is_pushed_down_to_both_scans(spark, awkward_dir, capsys):
    load_histories(spark, awkward_dir).where("store_id = 'CA_1'").panel().explain(
        "formatted"
    )
    assert (
        len(
            re.findall(
                r"PushedFilters: .*EqualTo\(store_id,CA_1\)", capsys.readouterr().out
            )
        )
        == 2
    )


def test_day_explode_uses_whole_stage_codegen(spark, awkward_dir, capsys):
    matrix_df = load_histories(spark, awkward_dir).matrix()
    matrix_df.collect()
    matrix_df.explain()
    assert re.search(r"\*\(\d+\) Generate explode\(day_no", capsys.readouterr().out)


def test_report_without_per_series_steps_does_not_shuffle_by_series(
    spark, awkward_dir, capsys
):
    assert "hashpartitioning(store_id" not in get_query_plan(
        sales_analysis.calendar_effects(spark, awkward_dir), capsys
    )


@pytest.mark.parametrize(
    "step, reads_sales, reads_prices",
    [
        (day_of_week, False, False),
        (price_change, False, True),
        (lag_features, True, False),
        (join_prices, False, True),
        (unpivot_days, True, False),
    ],
)
def test_step_prunes_unused_sales_and_price_columns(
    spark, awkward_dir, capsys, step, reads_sales, reads_prices
):
    step(spark, awkward_dir).explain("formatted")
    read_schemas = " ".join(re.findall("ReadSchema: .*", capsys.readouterr().out))
    assert ("d_1:" in read_schemas, "sell_price:" in read_schemas) == (
        reads_sales,
        reads_prices,
    )


def test_partition_count_scales_with_input_size(spark, awkward_dir, monkeypatch):
    n_bytes = sum(
        path.stat().st_size
        for path in Path(awkward_dir, "sales_wide.parquet").iterdir()
    )
    monkeypatch.setattr(runtime, "INPUT_BYTES_PER_TASK", n_bytes / 99.5)
    assert (
        runtime.estimate_num_partitions(
            spark, load_histories(spark, awkward_dir, with_prices=False).series
        )
        == 100
    )


def test_rmse_does_not_clip_negative_forecasts(spark, tmp_path):
    data_dir = write_history(tmp_path, {("CA_1", "returns"): [-2] * 28 + [1]})
    assert scores.series_rmse(spark, data_dir).collect() == [
        ("CA_1", "returns", 1, 3.0)
    ]
