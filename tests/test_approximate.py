"""Approximate jobs stay within their stated error against exact answers,
and the classifiers are deterministic and useful on held-out dates."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gapfill.operators import daily as D
from gapfill.operators import forecast
from gapfill.operators import model as M
from gapfill.plans import backtest, daily, inputs, model, trades
from gapfill.sources import tables as T
from tests.conftest import data_root


def _within_rank(values, q, got, tol):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol * n for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gap_quantiles_rank_error(spark, folder):
    d = os.path.join(data_root(), folder)
    out = daily.approx_gap_quantiles(spark, d).collect()
    gaps = D.with_gap_percent(T.daily_bars(spark, d)).where(F.col("gap_percent").isNotNull())
    sectors = inputs.company(spark, d).select("ticker", "sector")
    exact = {}
    for r in gaps.join(sectors, "ticker", "left").select("sector", "gap_percent").collect():
        exact.setdefault(r.sector, []).append(r.gap_percent)
    assert {r.sector for r in out} == set(exact)
    for r in out:
        vals = exact[r.sector]
        assert r.n == len(vals)
        for q, name in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            assert _within_rank(vals, q, r[name], 0.01), (r.sector, name)


def test_trade_size_quantiles_and_distinct_tickers(spark):
    d = os.path.join(data_root(), "odd")
    distinct = T.trades(spark, d)
    exact = {}
    for r in distinct.select("ticker", "qty").collect():
        exact.setdefault(r.ticker, []).append(r.qty)
    for r in trades.approx_trade_size_quantiles(spark, d).collect():
        vals = exact[r.ticker]
        assert r.trades == len(vals)
        for q, name in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            assert _within_rank(vals, q, r[name], 0.01)
    from gapfill.functions.clock import local_date

    exact_days = {
        r.date: (r.t, r.k)
        for r in distinct.groupBy(local_date("ts").alias("date"))
        .agg(F.count("*").alias("t"), F.count_distinct("ticker").alias("k"))
        .collect()
    }
    for r in trades.approx_distinct_traded_tickers(spark, d).collect():
        t, k = exact_days[r.date]
        assert r.trades == t and abs(r.tickers - k) <= 0.05 * k


def test_classifier_is_deterministic_and_beats_chance(spark):
    d = os.path.join(data_root(), "sf0.1")
    a = {(r.ticker, r.date): (r.p_win, r.label, r.held_out) for r in model.gap_fill_classifier(spark, d).collect()}
    b = {(r.ticker, r.date): r.p_win for r in model.gap_fill_classifier(spark, d).collect()}
    assert all(abs(a[k][0] - b[k]) < 1e-9 for k in a)
    held = [(p, y) for p, y, h in a.values() if h]
    pos = [p for p, y in held if y == 1]
    neg = [p for p, y in held if y == 0]
    assert all(0.0 <= p <= 1.0 for p, _ in held)
    if len(held) >= 30 and pos and neg:
        auc = sum((n < p) + 0.5 * (n == p) for p in pos for n in neg) / (len(pos) * len(neg))
        assert auc >= 0.6


@pytest.fixture(scope="module")
def past_sessions(spark):
    """Sessions made up for the test: deep gaps win less often, and some facts are missing."""
    rng, rows = random.Random(8), []
    for k in range(600):
        gap = -rng.uniform(2, 8)
        volume, size = (None if rng.random() < 0.2 else v for v in (rng.uniform(0, 5), rng.uniform(7, 12)))
        rows.append((f"T{k}", dt.date(2024, 1, 1) + dt.timedelta(days=k // 30), int(rng.random() < 1 + gap / 9), gap, volume, size))
    return spark.createDataFrame(rows, "ticker string, date date, label int, gap_percent double, relative_volume double, log_cap double")


def test_each_date_is_scored_like_a_separate_fit_on_earlier_dates(past_sessions):
    got = {r.ticker: r for r in M.walk_forward(past_sessions).collect()}
    traits = M._traits()
    rows = past_sessions.select("ticker", "date", "label", F.array(*(traits[t] for t in M.TRAITS)).alias("x")).collect()
    assert len(got) == len(rows)
    for date in sorted({r.date for r in rows}):
        earlier = [r for r in rows if r.date < date]
        x, y = np.array([r.x for r in earlier]).reshape(-1, len(M.TRAITS)), np.array([r.label for r in earlier])
        w = M.fit_counts(x, np.ones(len(x)), y)
        for r in rows:
            if r.date == date:
                assert got[r.ticker].trained_sessions == len(earlier)
                assert math.isclose(got[r.ticker].p_win, 1 / (1 + math.exp(-np.dot(r.x, w))), abs_tol=1e-7)


def test_later_sessions_never_change_earlier_scores(past_sessions):
    cut = F.lit(dt.date(2024, 1, 12))
    changed = past_sessions.withColumn("label", F.when(F.col("date") >= cut, 1 - F.col("label")).otherwise(F.col("label")))
    before, after = ({r.ticker: r.p_win for r in M.walk_forward(s).where(F.col("date") <= cut).collect()} for s in (past_sessions, changed))
    assert before == after and len(set(before.values())) > 50


def test_walk_forward_on_stored_tables(spark):
    out = model.gap_fill_walk_forward(spark, os.path.join(data_root(), "sf0.01")).orderBy("date").collect()
    assert all(r.trained_sessions == 0 and r.p_win == 0.5 for r in out if r.date == out[0].date)
    assert all(0.0 < r.p_win < 1.0 for r in out) and out[-1].trained_sessions > 0


def recovery_inputs(spark, late: float = 1.0):
    """Sessions and bars made up for the test; ``late`` scales closes from 09:30 on of held-out dates."""
    rng, sessions, bars = random.Random(3), [], []
    for k in range(900):
        day, ticker = dt.date(2024, 1, 1) + dt.timedelta(days=k % 30), f"T{k}"
        sessions.append((ticker, day, 95.0, 100.0))
        close = 95.0
        for minute in range(0, 60, 5):
            close += rng.gauss(0.1, 0.5)
            bars.append((ticker, dt.datetime.combine(day, dt.time(9, 15)) + dt.timedelta(minutes=minute), close * (late if minute >= 15 and k % 30 >= 10 else 1), 0))
    bars = spark.createDataFrame(bars, "ticker string, bar_ts timestamp_ntz, bar_close double, priority int")
    return spark.createDataFrame(sessions, "ticker string, date date, open double, prev_close double"), bars.withColumn("date", F.to_date("bar_ts"))


def test_forecasts_use_only_what_is_known_by_then(spark):
    first = {r.ticker: r for r in forecast.with_forecast(forecast.recoveries(*recovery_inputs(spark))).collect()}
    again = {r.ticker: r for r in forecast.with_forecast(forecast.recoveries(*recovery_inputs(spark, 1.5))).collect()}
    assert len({r.date for r in first.values() if r.held_out}) == 20
    assert all(again[t].forecast == r.forecast for t, r in first.items())
    assert any(again[t].recovered != r.recovered for t, r in first.items())


def test_forecast_error_is_within_its_bound(spark):
    rows = backtest.gap_recovery_forecast(spark, os.path.join(data_root(), "sf0.1")).toPandas()
    held, usual = rows[rows.held_out], rows[~rows.held_out].recovered.median()
    assert len(held) >= 100 and rows.forecast.notna().all()
    assert (held.forecast - held.recovered).abs().median() <= 0.8 * (held.recovered - usual).abs().median()


def test_few_dates_are_never_held_out(spark):
    sessions, bars = recovery_inputs(spark)
    few = forecast.with_forecast(forecast.recoveries(sessions.where("date < '2024-01-03'"), bars))
    assert few.where("held_out or forecast is null").count() == 0 and few.count() == 60
    assert forecast.with_forecast(forecast.recoveries(sessions.where("false"), bars)).count() == 0
