"""What the physical plans of the main jobs read."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from gapfill.plans import report, trades
from tests.conftest import data_root


def _pushed(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return " ".join(re.findall(r"PushedFilters: \[([^\]]*)", plan))


def test_report_reads_only_bars_of_the_lookback(spark):
    pushed = _pushed(report.gap_fill_report(spark, os.path.join(data_root(), "sf0.001")))
    assert "GreaterThanOrEqual(ts," in pushed and "LessThan(ts," in pushed


@pytest.mark.parametrize("job,tables", [(trades.gap_fill_report_from_trades, ["trades"]), (report.stage_counts, ["daily_bars", "intraday_bars"])])
def test_large_tables_are_scanned_once(spark, job, tables):
    df = job(spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan parquet" in line]
    for table in tables:
        assert len([s for s in scans if f"/{table}.parquet" in s]) == 1, table
