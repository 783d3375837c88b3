"""Snapshot lines and vendor payloads: edge cases of the raw feeds.

All records below are made up for the tests.
"""

import datetime as dt

from candlewick.sources import payloads as P

GOOD = ('{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "priceData": {"open": "100.0000",'
        ' "high": "101.2500", "low": "99.7500", "close": "101.0000", "volume": "100"}}')


def lines_df(spark, lines):
    rows = [(f"f{i:03d}.json", dt.datetime(2024, 1, 2, 15, 0, i), line)
            for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, line string")


def payloads_df(spark, bodies):
    rows = [(i, 1, "AAA", dt.datetime(2024, 1, 2, 15, 0, i), 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "payload_id long, round_id long, requested_symbol string, fetched_at timestamp, "
              "http_status int, body string")


SERIES = ('{"Meta Data": {"2. Symbol": "AAA", "4. Interval": "1min", "6. Time Zone": '
          '"US/Eastern"}, "Time Series (1min)": {'
          '"2024-01-02 09:31:00": {"1. open": "101.0000", "2. high": "103.2500", "3. low": '
          '"100.7500", "4. close": "103.0000", "5. volume": "100"}, '
          '"2024-01-02 09:30:00": {"1. open": "100.0000", "2. high": "101.2500", "3. low": '
          '"99.7500", "4. close": "101.0000", "5. volume": "100"}}}')


def test_payload_flattening_and_rejects(spark):
    bodies = [SERIES, '{"Note": "limit reached"}', None, SERIES[:80],
              SERIES.replace('"103.0000"', '"n/a"'), '{"Time Series (1min)": {}}', '{"Time Series (1min)": 5}']
    payloads = payloads_df(spark, bodies)
    bars = P.flatten_payloads(payloads).collect()
    assert sorted((r.payload_id, r.ts) for r in bars) == [
        (0, dt.datetime(2024, 1, 2, 14, 30)), (0, dt.datetime(2024, 1, 2, 14, 31)),
        (4, dt.datetime(2024, 1, 2, 14, 30))]
    assert {r.interval for r in bars} == {"1min"}
    rejects = {r.payload_id: (r.kind, r.n_bad, r.note)
               for r in P.payload_rejects(payloads).collect()}
    assert rejects == {1: ("no_series", 0, "limit reached"), 2: ("no_series", 0, None),
                       3: ("no_series", 0, None), 4: ("bad_entries", 1, None),
                       5: ("no_series", 0, None), 6: ("no_series", 0, None)}


def test_newest_bar_whatever_the_entry_order(spark):
    from candlewick.operators.bars import latest_bar
    bars = P.flatten_payloads(payloads_df(spark, [SERIES])).select(
        "symbol", "ts", "open", "close")
    newest = latest_bar(bars).collect()
    assert [(r.symbol, r.ts) for r in newest] == [("AAA", dt.datetime(2024, 1, 2, 14, 31))]


def test_payload_rejects_filter_no_unparsed_bodies(spark, capsys):
    payloads = spark.range(1).selectExpr("id payload_id", "id round_id", "timestamp'2024-01-02' fetched_at",
                                         "'A' requested_symbol", "'{}' || id body")
    P.payload_rejects(payloads).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if " Filter " in line]
    assert filters and not any("from_json" in line for line in filters)
