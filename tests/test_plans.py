"""Physical plans keep to the design: partial aggregates, no whole-table tasks,
no row-at-a-time Python, and scans that read only the columns they use."""

import os

import pytest

from candlewick.plans import history, trades


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("job", [history.rsi_window, history.rsi_smoothed, history.rsi_wilder, history.rsi_wilder_close])
def test_rsi_reads_the_bars_once(spark, folder, job):
    plan = plan_of(job(spark, folder))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert plan.count("Exchange hashpartitioning") <= 4


def test_newest_bars_are_cut_before_the_exchange_in_one_scan(spark, folder):
    plan = plan_of(history.newest_100_bars(spark, folder))
    assert plan.count("WindowGroupLimit") == 2 and plan.count("FileScan") == 1


def test_zone_counts_smooth_once(spark, folder):
    once = plan_of(history.rsi_zones(spark, folder))
    counts = plan_of(history.rsi_zone_counts(spark, folder))
    assert counts.count("ArrowEvalPython") == 2
    assert counts.count("FileScan") == once.count("FileScan")


def test_trade_scans_read_only_used_columns(spark, folder):
    plan = plan_of(trades.trade_top_volume(spark, folder))
    schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "venue" not in schema and "cond" not in schema
    assert "size" in schema
