"""Test ranks, quantiles, correlations, samples and sketches against exact calculations."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from panelcast.operators.ordering import describe, with_previous_value, with_rank
from panelcast.plans import monitoring
from tests.comparing import assert_same_rows
from tests.tables import START, add_rows, record


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame with most rows in one group and long runs of null values."""
    return spark.range(3000).selectExpr(
        "if(id % 10 < 8, 0, id % 7) AS owner",
        "hash(id) AS place",
        "if(id % 701 = 0, id, NULL) AS value",
    )


def test_range_partitioned_rank_matches_window_rank(skewed):
    group_window = Window.partitionBy("owner")
    rank = F.rank().over(group_window.orderBy("place"))
    expected_df = skewed.withColumns(
        {"group_size": F.count("*").over(group_window), "rank": rank}
    )
    assert_same_rows(with_rank(skewed, ["owner"], ["place"]), expected_df)


def test_previous_value_is_forward_filled_across_range_partitions(skewed):
    preceding_window = (
        Window.partitionBy("owner")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumn(
        "previous", F.last("value", True).over(preceding_window)
    )
    assert_same_rows(
        with_previous_value(skewed, ["owner"], "place", "value", "previous"),
        expected_df,
    )


def test_quantiles_are_interpolated(spark):
    groups = {
        "few": [1.0, 2.0, 3.0, 10.0, None],
        "one": [4.0],
        "tied": [2.0] * 500 + [7.0] * 500,
    }
    df = spark.createDataFrame(
        [(name, x) for name, vals in groups.items() for x in vals],
        "name string, value double",
    )
    summary = {
        name: stats
        for name, *stats in describe(df, ["name"], {"q25": 0.25, "q50": 0.5})
        .drop("std")
        .collect()
    }
    assert summary == {
        "few": [4, 4, 1, 1.75, 2.5, 10],
        "one": [1, 4, 4, 4, 4, 4],
        "tied": [1000, 4.5, 2, 2, 4.5, 7],
    }


def test_hot_items_are_detected_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    counts = Counter(
        {
            "tea": 3000,
            "": 200,
            "Tea": 130,
            "rare": 50,
            **{f"item {i}": 1 for i in range(9000)},
        }
    )
    records = [
        record(item)
        for item in np.random.default_rng(0)
        .permutation(list(counts.elements()))
        .tolist()
    ]
    request_rows = [
        (n, None, START, json.dumps(body))
        for n, body in enumerate([*records[:6000], record(month=0.5)])
    ]
    add_rows(tmp_path, "forecast_requests", request_rows + request_rows[:900])
    add_rows(
        tmp_path,
        "forecast_batches",
        [(1, None, START, json.dumps([*records[6000:], 7]))] * 2,
    )
    hot_items = monitoring.approx_hot_items(spark, str(tmp_path)).collect()
    assert {row.item_id: row.approx_count for row in hot_items} == pytest.approx(
        dict(counts.most_common(3)), abs=20
    )
    assert {row.n_records for row in hot_items} == {counts.total()}
