"""Small tables of edge-case rows. All values and data quality issues are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketloom.sources.bar_files import HEADER
from marketloom.sources.tables import SCHEMAS

INVALID_PRICES = (None, math.nan, math.inf, -math.inf, 0.0, -1.0)
MONTH_STARTS = pd.date_range("1995-11-01", "2024-12-01", freq="MS").date.tolist()
MONTH_ENDS = pd.date_range("2009-07-31", "2024-11-30", freq="ME").date.tolist()


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every standard table to `output_dir` as Parquet, empty unless `tables` has rows for it."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows, keyed by table name."""
    rng = np.random.default_rng(7)
    return {
        "price_ticks": _make_price_ticks(rng),
        "market_bars": _make_market_bars(rng),
        "bar_files": _make_bar_files(),
        "rate_sheet": _make_rate_sheet(rng),
        "stock_prices": _make_stock_prices(rng),
        "bond_yields": _make_bond_yields(rng),
        "wide_panel": [
            (1, date(2020, 1, 31), *INVALID_PRICES, *[5.0] * 6, math.nan, -0.01)
        ]
        * 2,
        "timing_calls": _make_timing_calls(rng),
        "basket_members": _make_basket_members(),
        "weight_history": _make_weight_history(),
        "weight_updates": _make_weight_updates(),
    }


def generate_random_walk(
    rng: np.random.Generator, length: int, drift: float = 0.004
) -> list[float]:
    """Return prices following a geometric random walk."""
    return (100 * np.exp(rng.normal(drift, 0.05, length).cumsum())).tolist()


def _make_price_ticks(rng: np.random.Generator) -> list[tuple]:
    start = datetime(2024, 8, 25, 23, 59, 59)
    times = [start + timedelta(days=int(day)) for day in rng.integers(0, 100, 300)]
    times += [datetime(1990, 1, 1), datetime(2024, 3, 10, 2, 30), datetime(2024, 9, 1)]
    prices = [*INVALID_PRICES, *generate_random_walk(rng, len(times))]
    ticks = [
        (
            tick_id - 5,
            tick_id % 2,
            time,
            start,
            price,
            None if tick_id % 7 == 0 else tick_id,
            None,
        )
        for tick_id, (time, price) in enumerate(zip(times, prices))
    ]
    return [*ticks, *ticks[::9], (999, 9, start, start, 1.0, None, "alone")]


def _make_market_bars(rng: np.random.Generator) -> list[tuple]:
    bars = []

    def add_bar(
        asset_id: int, day: date, price: float | None, low: float | None = 1.0, volume=5
    ) -> None:
        bars.append((len(bars), asset_id, day, 1.0, 1.0, low, 1.0, price, volume))

    dates_by_asset = {
        1: MONTH_STARTS,
        2: MONTH_STARTS[::2],
        -3: MONTH_STARTS[180:],
        4: MONTH_STARTS[240:],
    }
    for asset_id, days in (
        dates_by_asset | {5: MONTH_STARTS[:5], 6: MONTH_STARTS[215:240]}
    ).items():
        for day, price in zip(days, generate_random_walk(rng, len(days))):
            add_bar(asset_id, day, price)
    for i, day in enumerate(MONTH_STARTS[190:280]):
        add_bar(7, day, 64.0 if i < 60 else 64.0 * (0.2 + 0.001 * i) ** (i - 59))
    for day, price in zip(MONTH_STARTS[30::45], INVALID_PRICES):
        add_bar(1, day, price)
    add_bar(-3, MONTH_STARTS[250], 90.0, low=math.nan)
    add_bar(-3, MONTH_STARTS[260], 95.0, volume=None)
    for day in (
        date(1995, 12, 31),
        date(2014, 10, 31),
        date(2024, 11, 29),
        date(2024, 11, 30),
    ):
        add_bar(2, day, 120.0)
    return bars + bars[::11]


def _make_bar_files() -> list[tuple]:
    lines = [
        "2020-01-01,1,2,0.5,1.5,1.25,100",
        "2020-01-01,1,2,0.5,1.5,1.75,200",
        "2020-02-01,null,,0,-1,2,",
        "2020-02-30,1,1,1,1,1,1",
        "2020-03-01,1,1,1,1,1,1,",
        "2020-04-01, 1,1,1,1,1,1",
        "2020-05-01,1e3,1,1,1,1,1",
        "2020-06-01,1,1,1,1,1,1234567890123456789",
        "2020-07-01,1,1,1,1,1,123456789012345678",
        "2020-08-01,1.,1,1,1,1,1",
        f"2020-09-01,{'9' * 400},1,1,1,1,null",
        "2020-10-01,1,1,1,1,NULL,1",
        "2020-11-01,١,1,1,1,1,1",
        "2020-12-1,1,1,1,1,1,1",
        "",
        HEADER,
        "2024-11-30,1,1,1,1,1,1",
        "1995-12-31,1,1,1,1,1,1",
    ]
    return [
        (1, 1, "a.csv", "\ufeff" + "\r\n".join([HEADER, *lines])),
        (2, 1, "b.csv", "\ufeff2020-07-01,,,,,,\n2021-01-01,1,1,1,1,1,1\r"),
        (3, 99, "c.csv", "\n".join(lines) + "\n"),
        (4, 2, "d.csv", None),
        (5, 2, "e.csv", "<html>Too many requests</html>"),
    ]


def _make_rate_sheet(rng: np.random.Generator) -> list[tuple]:
    days = pd.date_range("1995-11-30", "2024-12-31", freq="ME").strftime("%Y-%m-%d")
    rows = [[3 * i, day, f"{rng.uniform(-0.5, 4):.3f}"] for i, day in enumerate(days)]
    for row, rate in zip(
        rows[20::31], [None, "NaN", "4,25", "1e1", "4.5\n", "\t2", " 3 ", "-250", "+1"]
    ):
        row[2] = rate
    for row, day in zip(
        rows[25::40], [None, "2001-02-30", "2001-2-28", "2003-01-31 00:00"]
    ):
        row[1] = day
    return [*map(tuple, rows), (10**12, " 2015-06-30", "9.5"), (-4, "2016-01-01", "1")]


def _make_stock_prices(rng: np.random.Generator) -> list[tuple]:
    num_months = len(MONTH_ENDS)
    series = {
        (stock, 1): generate_random_walk(rng, num_months) for stock in range(100, 113)
    }
    series[113, 1] = series[114, 1] = generate_random_walk(rng, num_months, drift=0.02)
    series |= {
        (120, 2): [5.0] * num_months,
        (121, 2): [8.0] * num_months,
        (122, 2): generate_random_walk(rng, num_months),
    }
    series[123, 2] = generate_random_walk(rng, 100)
    series[124, 2] = [None] * 120 + generate_random_walk(rng, num_months - 120)
    series[125, 2] = generate_random_walk(rng, 110) + [3.0] * (num_months - 110)
    series |= {
        (130, 3): generate_random_walk(rng, num_months),
        (140, 4): [None] * 150 + [1.0, 2.0],
    }
    series[101, 1][70:160:15] = INVALID_PRICES
    rows = [
        (stock, 5 if stock == 102 and day.year > 2019 else market, day, price)
        for (stock, market), prices in series.items()
        for day, price in zip(MONTH_ENDS, prices)
        if stock != 103 or day.month != 3
    ]
    return rows + rows[::13]


def _make_bond_yields(rng: np.random.Generator) -> list[tuple]:
    invalid_yields = {
        date(2016, 4, 30): None,
        date(2017, 10, 31): math.nan,
        date(2018, 4, 30): math.inf,
    }
    days = [day for day in MONTH_ENDS if day != date(2019, 10, 31)]
    return [
        (day, 100.0, invalid_yields.get(day, rng.uniform(-0.01, 0.05))) for day in days
    ]


def _make_timing_calls(rng: np.random.Generator) -> list[tuple]:
    constant_calls = {"bull": 1, "bear": 0, "Bear": 0, "β ": 0}
    calls = [
        (
            asset_id,
            model,
            day,
            constant_calls.get(model, [0, 1, 1, 0, None, -1, 2][rng.integers(7)]),
        )
        for asset_id in (1, -3, 4, 7, 8)
        for model in ("trend", "Trend", *constant_calls)
        for day in MONTH_STARTS[225:]
    ]
    return [*calls, *calls[::5], (4, "calm", MONTH_STARTS[300], 1)]


def _make_basket_members() -> list[tuple]:
    baskets = [
        (100, 101, 102, 103, 100),
        (113, 114, 104),
        (120, 121),
        (120, 121, 122),
        (130,),
    ]
    baskets += [(123, 124), (124, 125, 105), (100, 999), (140,)]
    return [
        (basket_id, stock)
        for basket_id, stocks in enumerate(baskets)
        for stock in stocks
    ]


def _make_weight_history() -> list[tuple]:
    basket_weights = [
        {100: 0.5, 101: 0.7, 103: 0.0},
        {100: 1.0, 104: None},
        {100: 1.0, 104: math.nan},
        {120: 1.0},
        {113: 1.0, 114: -1.0},
        {100: 1.0, 999: 0.0},
        {140: 1.0},
    ]
    return [
        (basket_id, day, strategy, stock, weight)
        for basket_id, weights in enumerate(basket_weights)
        for day, strategy in [
            (date(2016, 10, 30), "min_variance"),
            (date(2023, 4, 30), "max_sharpe"),
        ]
        for stock, weight in weights.items()
    ]


def _make_weight_updates() -> list[tuple]:
    existing_key = (0, date(2023, 4, 30), "max_sharpe")
    return [
        (-1, *existing_key, 101, 1.0),
        (9, *existing_key, 100, None),
        (9, *existing_key, 105, 0.4),
        (9, *existing_key, 105, 0.4),
        (3, 0, date(2023, 4, 30), "Max_Sharpe", 100, math.nan),
        (-7, 1, date(2016, 10, 30), "min_variance", 104, 1.0),
    ]
