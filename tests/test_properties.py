"""Random small logs: the Spark report equals a plain-Python reading of the rules."""

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.plans.pipeline import peak_report
from tidemark.schema import MESSAGE_LOG_SCHEMA
from tidemark.spec import date_range

DAY0 = dt.datetime(2024, 1, 10)

row = st.tuples(
    st.integers(0, 2 * 86400 - 1),  # seconds after 2024-01-10 00:00
    st.integers(0, 999_999),  # microseconds
    st.sampled_from([0, 1, 2, -1, None]),  # load delay in days
    st.sampled_from(["+1", "wa:+1", "WA:x", ":7", "ALL:1", None]),
    st.sampled_from([0, 1, 512, 513, 2048, 4096, 6145, None]),
    st.sampled_from([("LC", "TF"), ("LC", "STD"), ("lc", "tf"), (None, None)]),
    st.sampled_from([1, 2, -99, None]),
    st.sampled_from([0, 1, 3, None]),
    st.sampled_from(["svc", None]),
    st.sampled_from(["US", "CA", "us", None]),
    st.sampled_from(["a", "b"]),
)


def _labels(called, flags, ft, fc):
    def bit(b):
        return flags is not None and flags & b != 0

    if called is not None and ":" in called:
        ch, snd = called.split(":", 1)[0], "Channel Number"
    else:
        ch = "MMS" if bit(512) else "SMS"
        snd = (
            "Alpha Sender" if bit(2048) else "Short Code" if bit(4096) else "Toll Free" if (ft, fc) == ("LC", "TF") else "Long Code"
        )
    io = "outbound" if flags is not None and flags & 1 == 0 else "inbound"
    return ch, snd, io


def brute_force(rows, first, last, grace, widths):
    buckets = defaultdict(lambda: [0, 0, None, 0, False])
    for ts, load, called, flags, ft, fc, prov, seg, svc, cc in rows:
        day = ts.date()
        if not (first <= day <= last) or load is None or not (first <= load <= last + dt.timedelta(days=grace)):
            continue
        if cc not in ("US", "CA"):
            continue
        ch, snd, io = _labels(called, flags, ft, fc)
        for w in widths:
            s = ts.hour * 3600 + ts.minute * 60 + ts.second
            start = dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=s - s % w)
            for level in range(8):
                key = (
                    level,
                    "ALL" if level & 4 else ch,
                    "ALL" if level & 2 else snd,
                    -99 if level & 1 else prov,
                    day,
                    w,
                    start,
                    io,
                )
                b = buckets[key]
                b[0] += seg or 0
                b[1] += 1
                service_seg = 0 if svc is None else seg
                if service_seg is not None:
                    b[2] = (b[2] or 0) + service_seg
                b[3] += svc is not None
    peaks = {}
    for (level, ch, snd, prov, day, w, _, io), (seg, n, sseg, smsg, _) in buckets.items():
        if level and sseg is None:
            sseg = 0
        key = (ch, snd, prov, "ingress", day, w, io)
        old = peaks.get(key)
        vals = [seg, n, sseg, smsg]
        if old is None:
            peaks[key] = vals
        else:
            peaks[key] = [v if o is None else o if v is None else max(o, v) for o, v in zip(old, vals)]
    return {k: tuple(None if v is None else v / k[5] for v in vals) for k, vals in peaks.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=0, max_size=40), st.sampled_from([[3], [7, 3000], [1, 86400, 100000]]))
def test_report_equals_brute_force(spark, rows, widths):
    built = []
    for i, (sec, us, delay, called, flags, (ft, fc), prov, seg, svc, cc, acct) in enumerate(rows):
        ts = DAY0 + dt.timedelta(seconds=sec, microseconds=us)
        load = None if delay is None else ts.date() + dt.timedelta(days=delay)
        built.append((f"SM{i}", ts, load, called, flags, ft, fc, prov, seg, svc, cc, acct))
    df = spark.createDataFrame(built, MESSAGE_LOG_SCHEMA).repartition(3)
    got = {tuple(r)[:7]: tuple(r)[7:] for r in peak_report(df, [date_range("2024-01-10", "2024-01-10")], widths).collect()}
    plain = [(b[1], b[2], b[3], b[4], b[5], b[6], b[7], b[8], b[9], b[10]) for b in built]
    want = brute_force(plain, dt.date(2024, 1, 10), dt.date(2024, 1, 10), 3, widths)
    assert set(got) == set(want)
    for k, v in want.items():
        for a, b in zip(got[k], v):
            assert (a is None and b is None) or abs(a - b) <= 1e-12 * max(1.0, abs(b)), (k, got[k], v)
