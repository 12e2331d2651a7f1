"""Approximate queries checked against exact brute-force answers and their error bounds."""

from collections import defaultdict

import pytest

from tests.compare import duck
from tests.conftest import tables
from tidemark.plans import burstiness

SEL = """SELECT * FROM message_log
WHERE CAST(date_created AS DATE) BETWEEN DATE '2026-10-05' AND DATE '2026-10-20'
  AND data_load_date BETWEEN DATE '2026-10-05' AND DATE '2026-10-23' AND to_cc IN ('US', 'CA')"""


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_bucket_rate_quantiles_within_rank_error(spark, sf):
    _, rows = duck(
        f"""SELECT CAST(date_created AS DATE) d, CASE WHEN (flags & 1) = 0 THEN 'outbound' ELSE 'inbound' END io,
                   COUNT(*) n FROM ({SEL}) s
            GROUP BY d, io, hour(date_created), minute(date_created)""",
        tables(sf),
    )
    exact = defaultdict(list)
    for d, io, n in rows:
        exact[(d, io)].append(n)
    got = burstiness.approx_bucket_rate_quantiles(spark, tables(sf)).collect()
    assert {(r.date, r.in_out) for r in got} == set(exact)
    for r in got:
        counts = sorted(exact[(r.date, r.in_out)])
        assert r.buckets == len(counts)
        for q, v in [(0.5, r.p50_mps), (0.9, r.p90_mps), (0.99, r.p99_mps)]:
            n = len(counts)
            ranks = [i + 1 for i, c in enumerate(counts) if abs(c / 60.0 - v) < 1e-12]
            assert ranks, (r, q)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r, q, ranks)


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_distinct_accounts_within_five_percent(spark, sf):
    _, rows = duck(
        """SELECT CAST(date_created AS DATE), CASE WHEN called LIKE '%:%' THEN split_part(called, ':', 1)
                  WHEN (flags & 512) <> 0 THEN 'MMS' ELSE 'SMS' END, COUNT(DISTINCT account_sid)
           FROM message_log WHERE date_created IS NOT NULL AND (flags & 1) = 0 GROUP BY ALL""",
        tables(sf),
    )
    exact = {(d, c): n for d, c, n in rows}
    got = {(r.date, r.channel_name): r.accounts for r in burstiness.approx_distinct_accounts_daily(spark, tables(sf)).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("sf", ["odd", "sf0.1"])
def test_top_accounts_heavy_hitter_bounds(spark, sf):
    _, rows = duck("SELECT account_sid, COUNT(*) FROM message_log WHERE (flags & 1) = 0 GROUP BY 1", tables(sf))
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.account_sid: r for r in burstiness.approx_top_accounts(spark, tables(sf)).collect()}
    for acct, n in exact.items():
        if n >= 0.01 * total:
            assert acct in got
        if n < 0.009 * total:
            assert acct not in got
    for acct, r in got.items():
        assert abs(r.messages - exact[acct]) <= 0.001 * total
        assert abs(r.share - r.messages / total) < 1e-12
    assert max(exact.values()) / total > 0.05 and max(exact, key=exact.get) in got
