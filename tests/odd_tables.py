"""Edge-case rows for the sample tables. All of them, including the malformed CSV lines, are synthetic test data."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf
LARGE_ID = 2**53 + 1


def write(sample_dir: str, output_dir: Path) -> str:
    """Append edge-case rows to each sample table and write the results to the output directory."""
    edge_cases = {
        "demand_history": (("date", "store", "item", "sales"), _history()),
        "demand_horizon": (("id", "date", "store", "item"), _horizon()),
        "demand_reports": (
            ("report_id", "reported_at", "date", "store", "item", "sales", "withdrawn"),
            _reports(),
        ),
        "input_lines": (("line_id", "file_name", "kind", "line_no", "line"), _lines()),
        "planner_forecasts": (
            ("source", "date", "store", "item", "predicted"),
            _forecasts(),
        ),
        "tuning_logs": (("run_id", "iteration", "mae", "smape"), _logs()),
        "model_nodes": (
            ("tree", "node", "feature", "threshold", "gain", "score"),
            _nodes(),
        ),
        "lineitem": (("l_suppkey", "l_shipdate", "l_quantity"), _order_lines()),
    }
    for name, (columns, rows) in edge_cases.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        extra = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, extra]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _days(start: date, count: int) -> list[date]:
    return [start + timedelta(offset) for offset in range(count)]


def _series(start: date, store: int, item: int, sales: list) -> list[tuple]:
    return [
        (start + timedelta(offset), store, item, value)
        for offset, value in enumerate(sales)
    ]


def _history() -> list[tuple]:
    edge_values = [
        4.0,
        None,
        NAN,
        5.0,
        INF,
        -INF,
        6.0,
        -1.0,
        -0.5,
        3.0,
        -7.0,
        0.0,
        2.25,
    ]
    return [
        # Data skew: a single day holds a third of all rows.
        *[(date(2016, 5, 5), 2, 1, float(i % 50)) for i in range(8000)],
        # All edge-case values on a negative key, extending into the forecast horizon.
        *_series(date(2015, 6, 1), -1, LARGE_ID, edge_values * 75),
        # A gap long enough for exponential weights to underflow.
        *_series(
            date(2013, 1, 1),
            8,
            1,
            [3.0, 5.0, 6.0] * 4 + [None] * 1438 + [3.0, 5.0, 6.0] * 10,
        ),
        *_series(date(2016, 12, 1), 8, 2, [None] * 100),
        *_series(date(2015, 12, 1), 8, 3, [0.0] * 450),
        *_series(date(2017, 2, 1), 9, 1, [20.0] * 15),
        *_series(date(2017, 11, 1), 10, 30, [9.0] * 20),
        (date(2016, 2, 29), 12, 1, 7.0),
        (None, 1, 1, 1.0),
        (date(2017, 1, 1), None, 40, 1.0),
        (date(2017, 1, 1), 41, None, INF),
        (None, None, None, None),
    ]


def _horizon() -> list[tuple]:
    forecast_keys = [
        *[(day, -1, LARGE_ID) for day in _days(date(2018, 1, 10), 60)],
        *[(day, 8, 2) for day in _days(date(2017, 3, 1), 20)],
        *[(day, 10, 30) for day in _days(date(2017, 11, 15), 70)[::3]],
        (date(2018, 2, 1), 99, 99),
    ]
    return [(LARGE_ID + i, *row) for i, row in enumerate(forecast_keys)]


def _reports() -> list[tuple]:
    day = date(2017, 11, 3)
    midnight = datetime(2017, 11, 5)
    reports = [
        (midnight - timedelta(microseconds=1), day, 10, 30, 1.0, False),
        (midnight, day, 10, 30, 2.0, False),
        (midnight, day, 10, 30, 3.0, False),
        (midnight + timedelta(6), day, 10, 30, INF, False),
        (midnight + timedelta(40), date(2016, 2, 29), 12, 1, None, True),
        (midnight, date(2016, 2, 29), 12, 1, 8.0, False),
        (midnight, date(2018, 1, 12), -1, LARGE_ID, 5.0, True),
        (midnight, date(2016, 12, 5), 8, 2, NAN, False),
        (midnight, date(2017, 1, 1), 50, 50, -3.0, False),
        (midnight, date(2017, 1, 2), 51, 50, 3.0, True),
        (midnight, None, 1, 1, 1.0, False),
        *[
            (midnight, *row, False)
            for row in _series(date(2016, 1, 1), 52, 1, [6.0] * 3 + [None] * 397)
        ],
    ]
    rows = [(10**12 + i, *report) for i, report in enumerate(reports)]
    return rows + rows[:6] + [rows[2]] * 500


def _lines() -> list[tuple]:
    numbers = [
        "1e3",
        "-.5",
        "+5.",
        "1E-400",
        "1e999",
        ".",
        "1e",
        "1d",
        "0x1p3",
        "inf",
        "nan",
        "na",
        "NA",
        "NaN",
        "",
    ]
    numbers += ["٣", "9" * 20_000, "9" * 20_000 + "x", "5\n", "5\u00a0"]
    dates = [
        "2016-02-29",
        "2017-02-29",
        "2017-1-01",
        "0000-01-01",
        "1582-10-10",
        "9999-12-31",
        "2017-01-01T00",
    ]
    keys = [
        "007",
        "9" * 18,
        "9" * 19,
        "-1",
        "+1",
        "1.0",
        "",
        '""1""',
        '" 1"',
        '"',
        "１",
    ]
    files = {
        ("odd/train.csv", "train"): [
            "\ufeffdate,store,item,sales",
            *[f"2017-01-01,1,2,{number}" for number in numbers],
            *[f"{day},1,2,3" for day in dates],
            *[f"2017-01-01,{key},2,3" for key in keys],
            ' "2017-01-01" ,\t1, "2","3.5"\r',
            '2017-01-01,1,2,"3,5"',
            "2017-01-01,1,2",
            ",,,",
            ",,,,,,,",
            "\u00a0",
            " \t\r",
            "",
            None,
        ],
        ("odd/test.csv", "test"): [
            "id,date,store,item",
            "5,2018-01-01,1,2",
            "NA,2018-01-01,1,2",
            "x,y,z,w",
        ],
        ("odd/Test.csv", "Test"): [
            "id,date,store,item",
            "5,2018-01-01,NA,2",
            "-6,7,,2.5",
            " ",
        ],
        ("odd/empty.csv", "train"): ["date,store,item,sales"],
    }
    lines = [
        (*file_key, line_no, line)
        for file_key, file_lines in files.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    return [(10**9 + i, *line) for i, line in enumerate(lines)]


def _forecasts() -> list[tuple]:
    edge_values = [0.0, NAN, INF, -1.0, -3.0, None, 4.5]
    return [
        *[
            ("", day, -1, LARGE_ID, edge_values[i % 7])
            for i, day in enumerate(_days(date(2017, 2, 1), 120))
        ],
        *[("only zeros", day, 8, 3, 0.0) for day in _days(date(2017, 1, 1), 100)],
        *[("never paired", day, 8, 2, 1.0) for day in _days(date(2017, 3, 25), 10)],
        *[("one pair", date(2017, 2, 1), 9, 1, float(i % 9)) for i in range(1500)],
        ("no value", date(2017, 2, 1), 9, 1, -INF),
    ]


def _logs() -> list[tuple]:
    return [
        (-1, 5, None, NAN),
        *[(-2, step, None, 1.0) for step in (1, 200, 201, 300)],
        *[(-3, step, 1.0, 1.0) for step in (1, 2, 500)],
        *[
            (-4, step, 1 / step, -INF if step == 7 else 2.0 + step)
            for step in range(1, 260)
        ],
        *[
            (-5, 1, 3.0, 3.0),
            (-5, 201, 2.0, 2.0),
            (-5, 201, 5.0, 1.0),
            (-5, 400, 2.0, 1.0),
        ],
        *[(-6, step, 1.0, None) for step in (-(2**31), 2**31 - 1)],
    ]


def _nodes() -> list[tuple]:
    return [
        (-3, 1, None, None, None, 0.01),
        (200, 2, "month", 1.5, INF, 9.0),
        (201, 1, "sales_lag_7", 2.0, 1.0, 0.02),
        (201, 3, "store", 0.0, None, 0.03),
        (201, 6, None, None, None, -0.04),
        (201, 7, None, None, None, 5.0),
        (202, 1, "dayofweek", NAN, NAN, 0.05),
        (202, 2, "Month", 0.0, 2.0, 0.06),
        (202, 3, None, None, None, 5.0),
        (203, 1, "dayofyear", None, 1.0, 0.07),
        (203, 3, None, None, None, 5.0),
        (204, 1, "sales_lag_91", -INF, 1.0, -0.08),
        (204, 3, None, None, None, 0.09),
    ]


def _order_lines() -> list[tuple]:
    start = datetime(1996, 1, 1, 23, 59)
    return [
        (-1, start, 1e18),
        *[
            (-1, start + timedelta(offset), [0.1, NAN, INF, None, -2.0][offset % 5])
            for offset in range(3, 800, 3)
        ],
        (-2, start, None),
        (None, start, 1.0),
        (1, None, 1.0),
    ]
