"""Hand-checkable bars: five symbols, twelve one-minute bars each.

On 2024-01-02 from 14:30 to 14:41 UTC (09:30 New York). close = open +
change, the next bar opens at that close, high = max(open, close) + 0.25,
low = min(open, close) - 0.25.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

START = dt.datetime(2024, 1, 2, 14, 30)
SERIES = {  # symbol: (first open, changes, volume per bar)
    "AAA": (100, [1, 2, -1, 0, 3, -2, 1, -1, 2, 1, -3, 2], 100),
    "BBB": (50, [0.5] * 12, 300),
    "CCC": (20, [1, -1] + [0] * 10, 300),
    "DDD": (80, [-1] * 12, 50),
    "EEE": (10, [0] * 12, 10),
}
BAR_SCHEMA = ("symbol string, ts timestamp, open decimal(18,4), high decimal(18,4), "
              "low decimal(18,4), close decimal(18,4), volume bigint")


def golden_rows(symbols=None):
    rows = []
    for symbol, (first, changes, volume) in SERIES.items():
        if symbols and symbol not in symbols:
            continue
        price = Decimal(str(first))
        for i, change in enumerate(changes):
            open_ = price
            close = open_ + Decimal(str(change))
            rows.append((symbol, START + dt.timedelta(minutes=i), open_,
                         max(open_, close) + Decimal("0.25"), min(open_, close) - Decimal("0.25"),
                         close, volume))
            price = close
    return rows


def golden_bars(spark, symbols=None):
    return spark.createDataFrame(golden_rows(symbols), BAR_SCHEMA)


def at(hh, mm):
    return dt.datetime(2024, 1, 2, hh, mm)
