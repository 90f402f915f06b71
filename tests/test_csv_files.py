"""Tests for reading and writing CSV files."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from panelcast import schemas
from panelcast.plans.forecasting import forecast_top_series
from panelcast.sources.csv_files import read_csv, write_csv
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def csv_dir(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("csv")
    for table_name in ("sales_wide", "retail_calendar", "sell_prices"):
        write_csv(
            spark.read.parquet(f"{awkward_dir}/{table_name}.parquet"),
            f"{data_dir}/{table_name}.csv",
        )
    return str(data_dir)


def write_external_csv_files(data_dir: Path, second_date: str = "2021-01-03") -> str:
    """Write CSVs that mimic an external export: different column order and case, extra columns and CRLF endings."""
    csv_by_table = {
        "sales_wide": "id,item_id,dept_id,cat_id,store_id,state_id,d_1,d_2\nx,007,D,C,CA_1,CA,3,\n",
        "retail_calendar": "date,wm_yr_wk,wday,d,event_name_1,event_type_1,snap_CA,snap_WI\n"
        f"2021-01-02,1,1,d_1,,,1,0\n{second_date},1,2,d_2,Fair,Civic,0,1\n",
        "sell_prices": "store_id,item_id,wm_yr_wk,sell_price\nCA_1,007,1,2\n",
    }
    for table_name, content in csv_by_table.items():
        (data_dir / f"{table_name}.csv").write_text(content, newline="\r\n")
    return str(data_dir)


def test_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        'say "hi"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        " x ",
        " ",
        "\t",
        "#1",
        "\\",
        '\\"',
        "棚卸",
        "null",
    ]
    df = spark.createDataFrame(
        [(text, n, text) for n, text in enumerate([*texts, None])],
        ["first", "n", "last"],
    )
    assert_same_rows(write_csv(df.coalesce(1), str(tmp_path / "texts")), df)


@pytest.mark.parametrize(
    ("item", "is_split"), [('"a, ""b"""', True), ('"two\nlines"', False)]
)
def test_large_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, item, is_split
):
    lines = [
        "store_id,item_id,wm_yr_wk,sell_price",
        f"CA_1,{item},1,2",
        *[f"CA_1,{'tea' * 300},1,2"] * 10_000,
    ]
    (tmp_path / "prices.csv").write_text("\n".join(lines))
    prices_df = read_csv(spark, str(tmp_path / "prices.csv"), schemas.PRICES)
    assert (prices_df.count(), prices_df.rdd.getNumPartitions() > 1) == (
        10_001,
        is_split,
    )
