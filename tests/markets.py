"""Builders for small market test datasets. All stocks, prices and signals are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from factorloom.sources.tables import BAR_COLUMNS, BAR_VALUES, PRICES, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}

# Deliberately malformed trade codes and edge-case remarks.
MALFORMED_CODES = [
    "600001.SH ",
    "600001.sh",
    " 000002.SZ",
    "000002．SZ",
    "",
    '60,"x".SH',
    "00\n1.SZ",
]
REMARKS = [
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "ends\r\nin\r",
    "更正\\",
    "long " * 4000,
]


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = (column.split(" ") for column in ddl.split(", "))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def cents(value) -> Decimal | None:
    return (
        None
        if value is None
        else Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


def weekdays(start: date, end: date) -> list[date]:
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() < 5]


def calendar(days: list[date]) -> list[dict]:
    return [{"dt": day} for day in days]


def bar(code: str | None, day: date | None, close, **overrides) -> dict:
    """Build a bar with equal OHLC prices, loaded after that day's market close."""
    return {
        "dt": day,
        "trade_code": code,
        **dict.fromkeys(PRICES, cents(close)),
        "volume": 100,
        "amount": cents(1000),
        "loaded_at": datetime.combine(day or date(2025, 1, 1), time(16)),
        **overrides,
    }


def numbered(rows: list[dict], id_column: str = "row_id") -> list[dict]:
    return [
        {**row, id_column: 7 * row_number}
        for row_number, row in enumerate(rows, start=1)
    ]


def generate_dirty_market(seed: int = 1) -> dict[str, list[dict]]:
    """Generate market tables with a high rate of every kind of data quality issue.

    The data covers about three dozen stocks over a two-year calendar with holidays.
    """
    rng = random.Random(seed)
    trading_days = [
        day
        for day in weekdays(date(2024, 4, 1), date(2026, 1, 16))
        if rng.random() > 0.06 and not date(2025, 7, 20) < day < date(2025, 11, 10)
    ]
    bar_days = [day for day in trading_days if day.year < 2026]
    codes = [f"6000{n:02d}.SH" for n in range(15)] + [
        f"0000{n:02d}.SZ" for n in range(15)
    ]
    codes += ["300001.SZ", "300002.SZ", "688001.SH", "830001.SH"]

    rows = [row for code in codes for row in _generate_stock_bars(rng, code, bar_days)]
    rows += [bar("600099.SH", day, 7.77) for day in bar_days]
    rows += [
        {**row, "trade_code": "000098.SZ"}
        for row in rows
        if row["trade_code"] == codes[0]
    ]
    rows += [
        bar("600097.SH", day, 5 + day.day) for day in bar_days[:30] + bar_days[-9:]
    ]
    rows += [_make_dirty_copy(rng, row) for row in rng.sample(rows, len(rows) // 25)]
    rows += [
        bar(codes[1], bar_days[200], 10 + version // 3 % 2) for version in range(90)
    ]
    rows += [bar(codes[2], date(2026, 1, 5), close) for close in (10, None)]
    rows.sort(key=lambda row: row["loaded_at"])

    pool = codes[:22] + codes[:3] + MALFORMED_CODES[:5] + ["609999.SH"]
    history_rows = [
        {name: row[name] for name in BAR_COLUMNS}
        for row in rows
        if row["loaded_at"] < datetime(2025, 11, 29)
        and row["trade_code"] not in codes[20:26]
    ]
    rng.shuffle(history_rows)
    return {
        "marketinfo": numbered(rows),
        "price_history": numbered(history_rows, "line_no"),
        "trade_calendar": calendar(trading_days),
        "stock_pool": [
            {
                "trade_code": code,
                "pool_style": rng.choice(["growth", "value", "value", None]),
            }
            for code in pool
        ],
        "securities": [
            {
                "trade_code": code,
                "industry": rng.choice(
                    ["banks", "banks", "Banks", "steel", "unknown", None]
                ),
                "delist_date": rng.choice([None, None, None, rng.choice(trading_days)]),
            }
            for code in [*codes[2:], "600097.SH", "600099.SH"]
        ],
        "st_periods": [
            _generate_st_period(rng, rng.choice(codes[10:15]), trading_days)
            for _ in range(14)
        ]
        * 2,
        "strategies": [
            {
                "strategy_id": strategy_id,
                "risk_profile": "aggressive",
                "top_n": 5,
                "capital": capital,
            }
            for strategy_id, capital in enumerate(
                map(cents, [1e6, 3333.33, None, 0, 9e9])
            )
        ],
        "signal_archive": numbered(
            _generate_signals(rng, [*codes, "600097.SH", "600099.SH"]), "line_id"
        ),
    }


def _generate_stock_bars(rng: random.Random, code: str, days: list[date]) -> list[dict]:
    """Generate one stock's bars with constant drift, trading halts and limit-up days.

    Some stocks list late or stop trading early.
    """
    close = cents(rng.uniform(2, 60))
    drift = rng.gauss(0, 0.003)
    rows = []
    for day in days[
        rng.choice([0, 0, 0, 50, 220]) : rng.choice([None, None, None, None, -40])
    ]:
        prev_close, draw = close, rng.random()
        if draw < 0.02:
            continue
        if draw < 0.04:
            rows.append(bar(code, day, close, volume=0, amount=cents(0)))
            continue
        gross_return = (
            rng.choice(["1.1", "1.1", "1.2"])
            if draw < 0.07
            else rng.gauss(0.997 + drift, 0.015)
        )
        close = max(cents(prev_close * Decimal(gross_return)), cents(0.5))
        open_price = cents(float(prev_close) * rng.gauss(1, 0.005))
        volume = rng.randrange(1, 900) * 100
        high = max(open_price, close) + cents(0.03)
        low = min(open_price, close) - cents(rng.random() / 9)
        prices = {"open_price": open_price, "high_price": high, "low_price": low}
        rows.append(
            bar(code, day, close, **prices, volume=volume, amount=volume * high)
        )
    return rows


def _make_dirty_copy(rng: random.Random, row: dict) -> dict:
    overrides = rng.choice(
        [
            {},
            {"close_price": cents(float(row["close_price"]) * rng.uniform(0.9, 1.12))},
            {rng.choice(BAR_VALUES): None},
            {rng.choice([*PRICES, "amount"]): cents(rng.choice([0, -1, 99]))},
            {"volume": -row["volume"]},
            {
                "dt": rng.choice(
                    [None, row["dt"] + timedelta(days=5 - row["dt"].weekday())]
                )
            },
            {"trade_code": rng.choice([None, *MALFORMED_CODES])},
        ]
    )
    delay = timedelta(hours=rng.choice([1, 7, 8, 30, 500, 3000]))
    return {
        **row,
        "remark": rng.choice(REMARKS),
        "loaded_at": row["loaded_at"] + delay,
        **overrides,
    }


def _generate_st_period(rng: random.Random, code: str, days: list[date]) -> dict:
    start = rng.choice(days)
    duration_days = rng.choice([None, -5, 0, 20, 40, 90])
    end = None if duration_days is None else start + timedelta(days=duration_days)
    return {"trade_code": code, "start_dt": start, "end_dt": end}


def _generate_signals(rng: random.Random, codes: list[str]) -> list[dict]:
    signals = []
    for strategy_id, num_weeks in enumerate([56, 55, 20, 52, 30, 1, 53]):
        for week in rng.sample(range(num_weeks), max(1, num_weeks * 3 // 4)):
            exec_date = date(2025, 1, 6) + timedelta(
                days=7 * week + rng.choice([0, 0, 0, 0, 1, 5])
            )
            signals += [
                {
                    "strategy_id": strategy_id,
                    "trade_code": code,
                    "weight": rng.choice(
                        [0.125, 0.125, 0.0333335, round(rng.random() / 4, 7)]
                    ),
                    "pred": rng.choice([rng.random(), rng.random(), math.nan, None]),
                    "signal_date": exec_date - timedelta(days=rng.choice([3, 3, 3, 0])),
                    "exec_date": exec_date,
                }
                for code in rng.sample(codes, rng.randint(1, 9))
            ]
    corruptions = [
        {"weight": weight} for weight in (0.0, -0.1, None, math.nan, 1.0, 1.5)
    ]
    corruptions += [
        {"trade_code": "609999.SH"},
        {"trade_code": None},
        {"trade_code": MALFORMED_CODES[0]},
    ]
    corruptions += [{"exec_date": None}, {"signal_date": None}]
    return signals + [
        {**signal, **rng.choice(corruptions)}
        for signal in rng.sample(signals, len(signals) // 8)
    ]
