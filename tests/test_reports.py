"""Report sentences: one per leader window, naming the symbol and the value."""

import datetime as dt
import glob
import os
import re

from candlewick.plans import history


def epoch_millis(naive_utc):
    return int(naive_utc.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_report_lines_name_winner_and_value(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = history.report_lines(spark, folder).collect()
    profit_windows = history.top_profit(spark, folder).count()
    volume_windows = history.top_volume(spark, folder).count()
    assert sum(r.kind == "profit" for r in rows) == profit_windows
    assert sum(r.kind == "volume" for r in rows) == volume_windows
    for r in rows:
        assert r.line
        if r.kind == "profit" and r.symbol is None:
            assert r.value == 0.0 and "No stock was profitable" in r.line
        elif r.kind == "profit":
            number = re.search(r"gaining ([0-9.]+) on average", r.line).group(1)
            assert r.symbol in r.line and abs(float(number) - r.value) <= 1e-15
            assert repr(r.value) in r.line or "e" in repr(r.value)
        else:
            assert r.symbol in r.line and str(int(r.value)) in r.line


def test_report_files_are_named_by_kind_and_window_end(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    reports = history.report_files(spark, folder)
    root = spark.conf.get("spark.checkpoint.dir")
    names = {os.path.basename(p) for p in glob.glob(os.path.join(root, "report_lines", "*", "*"))}
    expected = {f"{r.kind}_{epoch_millis(r.window_end)}.txt" for r in reports.collect()}
    assert expected <= names
