"""Forecast and anomaly checks on small series built by the test."""

import datetime as dt
import math

from tidemark.plans.forecasting import forecast_peaks, minute_anomalies
from tidemark.schema import MESSAGE_LOG_SCHEMA


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    start = dt.date(2026, 9, 7)
    weekly = [0.0, 1.0, 2.0, 1.0, 0.0, -2.0, -2.0]

    def truth(d):
        i = (d - start).days
        return 10.0 + 0.1 * i + weekly[d.weekday()]

    days = [start + dt.timedelta(days=i) for i in range(63)]
    train, held_out = days[:56], days[56:]
    history = spark.createDataFrame(
        [("SMS", "outbound", d, truth(d)) for d in train], "channel_name string, in_out string, date date, peak_mps double"
    )
    got = {r.date: r for r in forecast_peaks(history, horizon=7).collect()}
    assert sorted(got) == held_out
    for d in held_out:
        assert abs(got[d].forecast_peak_mps - truth(d)) < 0.05, (d, got[d].forecast_peak_mps, truth(d))
        assert got[d].lower_mps <= got[d].forecast_peak_mps <= got[d].upper_mps
        assert got[d].history_days == 56


def test_minute_spike_is_flagged_and_quiet_minutes_are_not(spark):
    base = dt.datetime(2026, 10, 1, 9, 0)
    rows = []
    k = 0
    for day in range(10):
        for minute in range(0, 60, 5):
            t = base + dt.timedelta(days=day, minutes=minute)
            rows.append((f"SM{k:032x}", t, t.date(), "+1", 0, "LC", "STD", 1, 1, None, "US", "AC1"))
            k += 1
    spike = base + dt.timedelta(days=4, minutes=33)
    for _ in range(40):
        rows.append((f"SM{k:032x}", spike, spike.date(), "+1", 0, "LC", "STD", 1, 1, None, "US", "AC1"))
        k += 1
    df = spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)
    flagged = minute_anomalies(df).collect()
    assert [(r.date, r.w_minute, r.messages) for r in flagged] == [(spike.date(), spike, 40)]
    every = {(r.w_minute): r for r in minute_anomalies(df, only_flagged=False).collect()}
    counts = [1] * 120 + [40]
    slots = 10 * 60
    mean = sum(counts) / slots
    std = math.sqrt(sum(c * c for c in counts) / slots - mean * mean)
    assert abs(every[spike].z_score - (40 - mean) / std) < 1e-9
    assert abs(every[spike].baseline_mps - mean / 60) < 1e-12
