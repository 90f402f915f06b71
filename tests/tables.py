"""Builders for small test input tables. All stores, items, requests and models are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from panelcast import schemas
from panelcast.models.trees import Forest, Split, Tree
from panelcast.schemas import FEATURES

FIRST_DATE = dt.date(2020, 10, 3)  # a Saturday
START = dt.datetime(2021, 2, 1, tzinfo=dt.timezone.utc)
N_DAYS = 120
NAN, INFINITY = float("nan"), float("inf")


def date_of(day: int) -> dt.date:
    """Return the date for column ``d_<day>``."""
    return FIRST_DATE + dt.timedelta(day - 1)


def retail_week_key(day: int) -> int:
    """Return the retail week key for ``day``. Keys are deliberately not in chronological order."""
    return 500 + 37 * ((day - 1) // 7) % 211


def timestamp_at_minute(minute: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minute)


def add_rows(
    data_dir: Path, table_name: str, rows: Sequence[Sequence], schema=None
) -> None:
    """Append ``rows`` to ``table_name`` as a new Parquet file."""
    schema = to_arrow_schema(schema or schemas.INPUT_SCHEMAS[table_name])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet"
    )


def calendar_rows(n_days: int) -> list[tuple]:
    events = {
        9: ('Bread, "Boots"', "Fair"),
        33: ("Fête\nd'hiver", None),
        47: (" padded ", "Fair"),
        60: (None, "Fair"),
    }
    return [
        (
            f"d_{day}",
            date_of(day),
            retail_week_key(day),
            *events.get(day % 61, (None, None)),
            None if day % 17 == 0 else int(day % 3 == 0),
            int(day % 4 == 0),
            int(day % 5 == 0),
        )
        for day in range(n_days, 0, -1)
    ]


def write_history(
    data_dir: Path,
    sales: Mapping[tuple[str, str], Sequence],
    prices: Sequence[tuple] = (),
) -> str:
    """Write wide-format sales keyed by (store, item), a calendar extending 56 days past the sales, and prices."""
    n_days = len(next(iter(sales.values())))
    schema = schemas.wide_sales_schema(f"d_{day}" for day in range(1, n_days + 1))
    rows = [
        (
            f"{item}_{store}",
            item,
            f"DEPT_{len(item) % 3}",
            f"CAT_{len(item) % 2}",
            store,
            store[:2],
            *units,
        )
        for (store, item), units in sales.items()
    ]
    add_rows(data_dir, "sales_wide", rows, schema)
    add_rows(data_dir, "retail_calendar", calendar_rows(n_days + 56))
    add_rows(data_dir, "sell_prices", prices)
    return str(data_dir)


def make_random_forest(
    seed: int,
    n_trees: int = 6,
    max_depth: int = 4,
    features: Sequence[int] | None = None,
) -> Forest:
    """Build unbalanced trees with non-contiguous node IDs, small thresholds and frequent repeat splits on a feature."""
    rng = np.random.default_rng(seed)

    def grow_subtree(tree: Tree, node_id: int, depth: int) -> Tree:
        if depth == max_depth or (depth > 1 and rng.random() < 0.25):
            tree.values[node_id], tree.covers[node_id] = rng.integers(
                -300, 400
            ) / 1024, int(rng.integers(1, 50))
        else:
            feature = int(rng.choice(features or len(FEATURES)))
            threshold = float(rng.integers(0, 5)) + (
                0.013 if "rolling" in FEATURES[feature] else 0
            )
            tree.splits[node_id] = Split(
                feature,
                threshold,
                2 * node_id + 2,
                2 * node_id + 1,
                float(rng.integers(0, 9)),
            )
            grow_subtree(
                grow_subtree(tree, 2 * node_id + 1, depth + 1),
                2 * node_id + 2,
                depth + 1,
            )
        return tree

    single_leaf_tree = Tree(values={0: 0.0}, covers={0: 1})
    return Forest(
        1.25,
        [*(grow_subtree(Tree(), 0, 0) for _ in range(n_trees - 1)), single_leaf_tree],
    )


def write_registry(data_dir: Path, models: Mapping[tuple[str, int], Forest]) -> None:
    versions, nodes = [], []
    for model_id, ((name, version), forest) in enumerate(models.items(), start=11):
        versions.append((model_id, name, version, model_id, forest.base_score, START))
        nodes += [(model_id, *node.values()) for node in reversed(forest.nodes())]
    add_rows(data_dir, "model_versions", versions)
    add_rows(data_dir, "model_nodes", nodes)


def record(item: object = "tea", day: int = N_DAYS + 1, **overrides) -> dict:
    """Build a valid forecast request for ``day`` and apply any field overrides."""
    date = date_of(day)
    features = {name: (day + i) % 5 for i, name in enumerate(FEATURES)}
    return {
        "item_id": item,
        **features,
        "year": date.year,
        "month": date.month,
        "day_of_month": date.day,
        **overrides,
    }


def edge_case_sales() -> dict[tuple[str, str], list]:
    rng = np.random.default_rng(7)

    def generate_sales(
        mean: float, null_days: Sequence[int] = (), **overrides: int
    ) -> list:
        units = {
            f"d_{day}": None if day in null_days else int(rng.poisson(mean))
            for day in range(1, N_DAYS + 1)
        }
        return list((units | overrides).values())

    shared_sales = generate_sales(4)
    return {
        ("CA_1", "tea"): generate_sales(6, d_40=-3, d_101=-9, d_118=-1),
        ("CA_1", "Tea"): shared_sales,
        ("CA_1", "tea "): shared_sales,
        ("CA_1", "größe"): generate_sales(2, null_days=[50]),
        ("CA_1", "Ａ"): generate_sales(0.2),
        ("CA_1", "\U0001f34e"): generate_sales(3, null_days=range(1, 40)),
        ("CA_1", ""): generate_sales(3, null_days=range(100, N_DAYS + 1)),
        ("TX_2", "tea"): generate_sales(5)[:45] + [0] * 30 + generate_sales(5)[:45],
        ("TX_2", "never"): [0] * N_DAYS,
        ("TX_2", "unknown"): [None] * N_DAYS,
        ("TX_2", "brief"): generate_sales(9, null_days=range(1, 88)),
        ("TX_2", "on the limit"): [None] * 2 + [1] * 28 + [0] * 63 + [2] * 27,
        ("NV_3", "tea"): generate_sales(3)[:90] + [0] * 30,
        ("NV_3", "one null row"): [4] * 28 + [None] * 92,
        ("WI_4", "tea"): generate_sales(7, null_days=[29, 58, N_DAYS]),
        ("ca_1", "idle"): generate_sales(0.05),
    }


def edge_case_prices() -> list[tuple]:
    rng, rows = np.random.default_rng(8), []
    for i, (store, item) in enumerate(edge_case_sales()):
        for day in range(1 + 21 * (i % 4), N_DAYS + 50, 7) if i % 7 != 3 else ():
            price = rng.choice([1.5, 1.5, 2.25, 3.0, 0.01, None, NAN, INFINITY])
            rows += [(store, item, retail_week_key(day), price)] * int(
                rng.choice([0, 1, 1, 1, 3])
            )
    return [
        *rows,
        ("CA_9", "tea", retail_week_key(1), 2.0),
        ("CA_1", "größe", 99, 2.0),
        ("CA_1", "tea", -5, None),
    ]


def edge_case_reports() -> list[tuple]:
    rng, rows = np.random.default_rng(9), []
    for store, item in list(edge_case_sales())[:11]:
        for day in range(N_DAYS + 1, N_DAYS + 36):
            for _ in range(rng.choice([0, 1, 2], p=[0.02, 0.88, 0.1])):
                rows.append(
                    (
                        store,
                        item,
                        date_of(day),
                        int(rng.integers(-1, 6)),
                        timestamp_at_minute(int(rng.integers(3))),
                    )
                )
    rows += [
        ("CA_1", "größe", date_of(50), 2, timestamp_at_minute(5)),
        ("CA_1", "tea", date_of(1), 20, timestamp_at_minute(5)),
        ("TX_2", "on the limit", date_of(60), 4, timestamp_at_minute(5)),
        ("NV_3", "tea", date_of(N_DAYS - 3), 8, timestamp_at_minute(5)),
        ("WI_4", "tea", date_of(N_DAYS + 40), 1, timestamp_at_minute(5)),
        ("CA_1", "tea", date_of(N_DAYS + 57), 1, timestamp_at_minute(5)),
        ("CA_1", "tea", dt.date(1970, 1, 1), 1, timestamp_at_minute(5)),
        ("CA_1", " tea", date_of(N_DAYS + 50), 1, timestamp_at_minute(5)),
        ("CA_1", "tea", date_of(N_DAYS + 1), None, timestamp_at_minute(9)),
        ("CA_1", "tea", None, 3, timestamp_at_minute(9)),
        (None, None, date_of(N_DAYS + 1), 3, timestamp_at_minute(9)),
    ]
    reports = [(report_id, *row) for report_id, row in enumerate(rows)]
    return [
        reports[i % len(reports)] for i in rng.permutation(len(reports) * 3 // 2)
    ] + reports[-2:]


def edge_case_request_bodies() -> list[str | None]:
    """Return a mix of valid and deliberately malformed request bodies."""
    valid_body = json.dumps(record())
    field_overrides = [
        {"month": 3.0},
        {"month": "3"},
        {"month": 3.5},
        {"month": "NaN"},
        {"month": 2, "day_of_month": 30},
        {"year": 1e15},
        {"lag_7": "NaN"},
        {"lag_7": "nan"},
        {"lag_7": " 1"},
        {"lag_7": "-1.5e1"},
        {"lag_7": "true"},
        {"is_weekend": True},
        {"lag_14": None, "sell_price": [1]},
        {"item_id": 7},
        {"item_id": 'größe "x"'},
        {"extra": {"month": "none"}},
        {"lag_28": NAN},
    ]
    return [
        *(
            json.dumps(record(item, day))
            for item in ("tea", "Tea", "")
            for day in range(N_DAYS - 1, N_DAYS + 6)
        ),
        *(json.dumps(record(**overrides), indent=1) for overrides in field_overrides),
        valid_body,
        valid_body[:-9],
        valid_body + " x",
        valid_body + valid_body,
        valid_body[:-1] + ",}",
        valid_body.replace('"', "'"),
        valid_body.replace("lag_7", "LAG_7"),
        valid_body[:-1] + ', "month": "bad"}',
        '{"month": "bad", ' + valid_body[1:],
        f"[{valid_body}]",
        json.dumps(valid_body),
        "{}",
        "null",
        "",
        None,
    ]


def edge_case_requests() -> list[tuple]:
    stores = ["CA_1", "CA_1", "CA_1", "TX_2", None]
    rows = [
        (i, stores[i % 5], timestamp_at_minute(i * 13), body)
        for i, body in enumerate(edge_case_request_bodies() * 2)
    ]
    return rows + rows[::3]


def edge_case_batches() -> list[tuple]:
    valid_body = json.dumps(record())
    batch_bodies = [
        json.dumps([record(day=day) for day in (5, 3, 5, 4)]),
        json.dumps([record(), record(month=0.5), record()]),
        json.dumps([record(), None, 3, [record()], valid_body]),
        f'[{valid_body[:-1]}, "lag_7": 4}}]',
        f"[{valid_body},]",
        f"[{valid_body}] 1",
        valid_body,
        " [ ] ",
        "[",
        "null",
        None,
    ]
    rows = [
        (i, "CA_1", timestamp_at_minute(i), body) for i, body in enumerate(batch_bodies)
    ]
    return rows + rows[:2]


def edge_case_price_lines() -> list[tuple]:
    week = retail_week_key(N_DAYS)
    lines = [
        "\ufeffstore_id,item_id,wm_yr_wk,sell_price",
        f"CA_1,tea,{week},1.5",
        f"CA_1,tea,{week},2.5\r",
        f'"CA_1"," Tea ","{week}",""',
        f' TX_2 ,"a, ""b""", 0{week} , 3 ',
        f"TX_2,tea,{retail_week_key(100)},3.0",
        f'CA_1, "tea",{week},1',
        f'CA_1,te"a,{week},1',
        f'CA_1,"tea"x,{week},1',
        f"CA_1,tea,{week}",
        f"CA_1,tea,{week},1" + "," * 3000,
        '" ",tea,x,y',
        "CA_1,tea,1234567890123456789,1",
        "CA_1,tea,١٢,1",
        "CA_1,tea,123456789012345678,1",
        f"CA_1,tea,{week},-1",
        f"CA_1,tea,{week},1.",
        f"CA_1,tea,{week},1\n",
        f"CA_1,tea,{week},1\r\r",
        'CA_1,"' + 'x""' * 5000 + f'",{week},1',
        "  ",
        "\r",
        "\t",
        "",
        None,
    ]
    rows = [
        (1, line_no, timestamp_at_minute(10), line)
        for line_no, line in enumerate(lines, start=1)
    ]
    rows += [
        (2, 2, timestamp_at_minute(5), f"CA_1,tea,{week},9"),
        (3, 2, timestamp_at_minute(10), f"TX_2,tea,{retail_week_key(100)},1.5"),
    ]
    return rows + rows[:4]


def edge_case_run_log() -> list[tuple]:
    entries = [
        (
            run_id,
            ["nightly", "Nightly"][run_id == 4],
            "a",
            "metric",
            f"fold_{fold}_mape",
            None,
            (run_id // 2 + fold) / 10,
            1,
        )
        for run_id in range(1, 8)
        for fold in (1, 2, 3)
    ]
    entries += [
        (1, "nightly", "a", "param", "max_depth", "5", None, 1),
        (1, "nightly", "b", "param", "max_depth", "6", None, 1),
        (5, "nightly", "a", "metric", "fold_1_mape", None, None, 2),
        (6, "nightly", "a", "metric", "fold_2_mape", None, NAN, 2),
        (7, "other", "a", "metric", "fold_2_mape", None, 9.0, 0),
        (8, "nightly", "a", "param", "fold_1_mape", "1", 1.0, 1),
    ]
    rows = [
        (entry_id, *entry[:-1], timestamp_at_minute(entry[-1]))
        for entry_id, entry in enumerate(entries)
    ]
    return rows + rows[:5]


def write_edge_case_tables(data_dir: Path) -> str:
    """Write all input tables, covering every data quality issue the jobs must handle."""
    tree_counts = {
        ("unit_forecaster", 1): 60,
        ("unit_forecaster", 2): 6,
        ("quick", 2): 3,
    }
    write_registry(
        data_dir,
        {
            key: make_random_forest(n_trees, n_trees)
            for key, n_trees in tree_counts.items()
        },
    )
    add_rows(data_dir, "sales_reports", edge_case_reports())
    add_rows(data_dir, "forecast_requests", edge_case_requests())
    add_rows(data_dir, "forecast_batches", edge_case_batches())
    add_rows(data_dir, "price_lines", edge_case_price_lines())
    add_rows(data_dir, "run_log", edge_case_run_log())
    return write_history(data_dir, edge_case_sales(), edge_case_prices())
