"""Chunked ordered scans equal a plain sequential scan, even with tiny chunks."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.queueing import MICROS, queue_delays, sessions

times = st.lists(st.integers(0, 60 * MICROS), min_size=1, max_size=60)


def plain_sessions(ts, gap):
    ts = sorted(ts)
    out, start, prev, n = [], ts[0], ts[0], 1
    for t in ts[1:]:
        if t - prev > gap:
            out.append((start, prev, n))
            start, n = t, 0
        prev, n = t, n + 1
    out.append((start, prev, n))
    return sorted(out)


def plain_delays(ts, cap):
    leave, out = None, []
    for t in sorted(ts):
        leave = t if leave is None else max(t, leave + MICROS / cap)
        out.append(leave - t)
    return sorted(out)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times, times, st.sampled_from([2, 3, 7]), st.sampled_from([1.5, 4.0]))
def test_sessions_match_sequential_scan(spark, a, b, chunk, gap):
    rows = [("A", t) for t in a] + [("B", t) for t in b]
    df = spark.createDataFrame(rows, "account_sid string, us long").repartition(4)
    got = sessions(df, ["account_sid"], gap, chunk_seconds=chunk).collect()
    for acct, ts in (("A", a), ("B", b)):
        mine = sorted((r.start_us, r.end_us, r.messages) for r in got if r.account_sid == acct)
        assert mine == plain_sessions(ts, int(gap * MICROS)), acct


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times, st.sampled_from([2, 5]), st.sampled_from([1, 3, 7]))
def test_queue_delays_match_sequential_scan(spark, a, chunk, cap):
    df = spark.createDataFrame([("A", t, cap) for t in a], "account_sid string, us long, cap int").repartition(3)
    got = sorted(r.delay_scaled / cap for r in queue_delays(df, ["account_sid"], chunk_seconds=chunk).collect())
    want = plain_delays(a, cap)
    assert len(got) == len(want)
    assert all(abs(x - y) < 1e-6 for x, y in zip(got, want)), (got[:5], want[:5])
