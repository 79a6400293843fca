"""Small synthetic market dataset for tests, with an injected signal and deliberate dirty records.

Returns tend to reverse the next day, so ``ret_1d`` is the feature that a model should find.
"""

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tickerloom.columns import PRICE_COLUMNS
from tickerloom.sources.tables import COLUMN_TYPES, table_path

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# The last two tickers sort in opposite orders by code point and by UTF-16 code unit.
TICKERS = [*(f"T{i:02d}" for i in range(20)), "t01", "T01 ", "Ｔ", "\U0001d413"]
DAYS = list(pd.bdate_range("2024-05-01", "2025-01-08").date)
PIT_HEADER = "Date,Ticker,Close,Volume,Reported EPS,Revenue,Net Income,Total Debt,Total Equity,Remark,Feed"
PRICE_HEADER = "Date,Ticker,Open,High,Low,Close,Adj Close,Volume "


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write all raw tables as Parquet, empty if no rows are given, and return the directory."""
    for name, types in COLUMN_TYPES.items():
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            table_path(data_dir, name),
        )
    return str(data_dir)


def generate_synthetic_tables() -> dict[str, list[dict]]:
    """Generate the rows of every raw table, keyed by table name."""
    rng = np.random.default_rng(7)
    return {
        "daily_prices": _number_and_reverse(_prices(rng), "line_no"),
        "pit_file_lines": _number_and_reverse(
            [{"line_text": text} for text in _generate_pit_lines(rng)], "line_no"
        ),
        "company_snapshot": _number_and_reverse(_generate_snapshot(rng), "line_no"),
        "price_file_lines": _generate_price_file_lines(),
        "price_corrections": _generate_corrections(rng),
        "index_membership": _generate_membership(),
        "archived_scores": _number_and_reverse(_scores(rng), "row_no"),
    }


def _number_and_reverse(rows: list[dict], id_col: str) -> list[dict]:
    """Assign non-consecutive IDs and reverse the rows to expose any reliance on physical order."""
    return [{**row, id_col: 3 * i + 1} for i, row in enumerate(rows)][::-1]


def _make_quote(
    ticker: str | None, day: date | None, price: float | None, volume=500.0
) -> dict:
    row = {"ticker": ticker, "trade_date": day, "volume": volume, "feed": "main"}
    return row | dict.fromkeys(PRICE_COLUMNS, price)


def _prices(rng: np.random.Generator) -> list[dict]:
    rows = [_make_quote("T00", DAYS[80], 1.0 + i) for i in range(2000)]
    for ticker in TICKERS:
        price, daily_return = rng.uniform(20, 80), 0.0
        for day in DAYS:
            daily_return = -0.6 * daily_return + rng.normal(0, 0.02)
            price *= 1 + daily_return
            if rng.random() > 0.02:
                rows.append(
                    _make_quote(ticker, day, price, float(rng.integers(100, 900)))
                )
    return rows + [
        _make_quote("T01", DAYS[0], None, None),
        _make_quote("T01", date(2017, 12, 29), 30.0, 77.0),
        _make_quote("T02", DAYS[100], nan, inf),
        _make_quote("T02", DAYS[101], -inf, None),
        _make_quote("T03", DAYS[5], 0.0, 0.0),
        _make_quote("T04", DAYS[3], -12.5, -1.0),
        _make_quote("T05", date(1970, 1, 1), 9.0),
        _make_quote("T05", None, 9.0),
        _make_quote(None, DAYS[9], 9.0),
        _make_quote("UNDATED", None, 9.0),
        _make_quote("", date(2024, 6, 30), 9.0),
        *(_make_quote("HALTED", day, 8.0, 0.1) for day in DAYS[:70]),
    ]


def _generate_pit_lines(rng: np.random.Generator) -> list[str]:
    lines = [PIT_HEADER]
    for ticker in TICKERS[:10]:
        for offset in rng.integers(0, 240, 12):
            fundamentals = [
                f"{rng.normal(5, 4):.2f}" if rng.random() < 0.6 else ""
                for _ in range(5)
            ]
            day = DAYS[0] + timedelta(days=int(offset))
            lines.append(
                ",".join([str(day), ticker, "1", "2", *fundamentals, "", "filing"])
            )
    # Edge cases and deliberately malformed records.
    return lines + [
        "",
        PIT_HEADER,
        "2005-03-01,T10,,,1.5,100,10,0,0,from long ago",
        '2024-06-03,T10,,,0,"1,250",N/A,3d,inf,"said ""ok"", 修正",press',
        "2024-06-04,T10,,,9,9,9,9,9,withdrawn,press",
        "2024-06-04,T10",
        '2024-06-04,T10,,,7,,,,,"never closed',
        "2024-06-05,T10,,,7,,,,,,press,",
        "2024-02-30,T10,,,7",
        ' 2024-06-08 ,"T11",,, .5 ,1E+3,1e999,+2.,-0,"",',
        ",,,",
    ]


def _generate_snapshot(rng: np.random.Generator) -> list[dict]:
    rows = [
        {
            "symbol": ticker,
            "sector": ("Tools", "tools", "Food, Drink")[i % 3],
            "pe": str(rng.integers(8, 16)),
            "div_yield": f" {rng.uniform(0, 5):.2f} ",
            "eps": f"${rng.uniform(1, 9):.2f}",
            "low_52w": "$15",
            "high_52w": f"{rng.uniform(60, 99):.1f}",
            "market_cap": f"${rng.integers(10**8, 10**10):,}",
            "ebitda": f"{rng.uniform(1e6, 1e8):.3E}",
            "ps": f"{rng.uniform(0.5, 9):.3f}",
            "pb": f"{rng.uniform(0.5, 9):.2f}",
        }
        for i, ticker in enumerate([*TICKERS[1:], "UNPRICED", None])
    ]
    rows[15] |= {"market_cap": "0", "pe": "1d"}
    rows[16] |= {"sector": None, "ps": "nan"}
    rows[17] |= {"eps": "0", "high_52w": "15"}
    return [*rows, {**rows[0], "pe": "999"}]


def _generate_price_file_lines() -> list[dict]:
    # Several of these files are deliberately malformed.
    files = [
        [PRICE_HEADER, *(f"{day},BIG,1,2,3,4,5,{day.day}" for day in DAYS * 5)],
        [
            '"Ticker", Date ,Volume,Adj Close,Close,Low,High,Open,Open',
            "a ,2024-01-02,1,2,3,4,,6,7",
        ],
        [
            PRICE_HEADER,
            "",
            "2024-13-01,B",
            ',"",nan,inf,"12,300", 4 ,1e2',
            PRICE_HEADER,
        ],
        [
            PRICE_HEADER,
            "2024-01-02,C,1,2,3,4,5,6",
            "2024-01-03,C,1,2,3,4,5,6,",
            '"open,C',
        ],
        ["date,Ticker,Open,High,Low,Close,Volume", "2024-01-02,D,1,2,3,4,5"],
        ['"Date,Ticker', "2024-01-02"],
        [PRICE_HEADER, ""],
        ["", PRICE_HEADER],
    ]
    return [
        {"file_id": file_id, **line}
        for file_id, texts in enumerate(files)
        for line in _number_and_reverse(
            [{"line_text": text} for text in texts], "line_no"
        )
    ]


def _generate_corrections(rng: np.random.Generator) -> list[dict]:
    quotes = [
        *(
            _make_quote(TICKERS[n % 4], DAYS[40 + n % 9], rng.uniform(20, 80))
            for n in range(60)
        ),
        _make_quote("T06", DAYS[20], None),
        _make_quote("T07", date(2024, 6, 1), 50.0),
        _make_quote("NEW", DAYS[7], inf),
        _make_quote("T08", DAYS[-1], 5.0),
        _make_quote("T17", None, 5.0),
        _make_quote(None, DAYS[7], 5.0),
    ]
    start = datetime(2025, 1, 11, tzinfo=UTC)
    rows = [
        {**quote, "received_at": start + timedelta(hours=10 * int(rng.integers(0, 6)))}
        for quote in _number_and_reverse(quotes, "correction_id")
    ]
    return rows + rows[::3]


def _generate_membership() -> list[dict]:
    intervals = [
        *((ticker, None, None) for ticker in TICKERS[8:]),
        ("T00", DAYS[10], DAYS[50]),
        ("T00", DAYS[10], DAYS[50]),
        ("T00", DAYS[30], DAYS[60]),
        ("T00", DAYS[60], DAYS[70]),
        ("T00", DAYS[90], None),
        ("T01", DAYS[50], DAYS[10]),
        ("T02", DAYS[5], DAYS[5]),
        ("T03", None, date(2024, 6, 1)),
        ("UNPRICED", date(2001, 1, 1), date(2030, 1, 1)),
        (None, None, None),
    ]
    return [
        dict(zip(COLUMN_TYPES["index_membership"], interval)) for interval in intervals
    ]


def _scores(rng: np.random.Generator) -> list[dict]:
    rows = []
    for target in ("target_1d_top50", "target_5d_top10"):
        for i, day in enumerate([*DAYS[:30:3], *DAYS[70:85:3]]):
            for ticker in TICKERS[1:]:
                prob = rng.random()
                outcome = (int(rng.random() < prob), rng.normal(0, 0.02))
                scores = {"boosted": prob, "forest": int(prob * 4) / 4, "buy_hold": 1.0}
                for model, score in scores.items():
                    fold = 1 + i // 5
                    rows.append(
                        (
                            target,
                            model,
                            fold,
                            day,
                            ticker,
                            outcome[0],
                            score,
                            outcome[1],
                        )
                    )
    rows += rows[:40:3] + [
        ("target_1d_top50", "forest", 1, DAYS[0], "T01", None, 0.9, 0.01),
        ("target_1d_top50", "forest", 1, DAYS[0], "T02", 1, nan, 0.01),
        ("target_1d_top50", "forest", 1, DAYS[0], "T03", 2, inf, 0.01),
        ("target_1d_top50", "forest", 1, DAYS[0], "T04", 1, 1.0, -inf),
        ("target_1d_top10", ' odd, "name" ', 1, DAYS[0], "T01", 1, 0.5, None),
        ("target_1d_top10", "", 2, DAYS[0], "T01", 0, 0.2, nan),
    ]
    return [dict(zip(list(COLUMN_TYPES["archived_scores"])[1:], row)) for row in rows]
