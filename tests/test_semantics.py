"""Hand-worked cases: labels, and a 24-row golden report with its variations."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.functions.labels import channel_name, direction, sender_type
from tidemark.plans.pipeline import peak_report
from tidemark.schema import MESSAGE_LOG_SCHEMA
from tidemark.spec import SpecError, date_range, normalize_widths, trailing_range

LABEL_CASES = [
    # called, flags, from_type, from_category -> channel, sender type, direction
    ("+1555", 0, "LC", "STD", "SMS", "Long Code", "outbound"),
    ("+1555", 513, "LC", "TF", "MMS", "Toll Free", "inbound"),
    ("+1555", 0, "SC", "TF", "SMS", "Long Code", "outbound"),
    ("+1555", 4096, "LC", "TF", "SMS", "Short Code", "outbound"),
    ("+1555", 6144, "LC", "TF", "SMS", "Alpha Sender", "outbound"),
    ("chat:+1555", 6656, "LC", "TF", "chat", "Channel Number", "outbound"),
    ("rich:agent:7", 1, None, None, "rich", "Channel Number", "inbound"),
    (":7", 0, None, None, "", "Channel Number", "outbound"),
    (None, 512, None, None, "MMS", "Long Code", "outbound"),
    ("+1555", None, "LC", "TF", "SMS", "Toll Free", "inbound"),
    (" WhatsApp:+1", 0, "lc", "tf", " WhatsApp", "Channel Number", "outbound"),
    ("+1555", (1 << 40) | 2048, "LC", "STD", "SMS", "Alpha Sender", "outbound"),
]


def test_label_rules(spark):
    df = spark.createDataFrame(
        [c[:4] for c in LABEL_CASES], "called string, flags bigint, from_type string, from_category string"
    )
    got = df.select(channel_name(), sender_type(), direction()).collect()
    assert [tuple(r) for r in got] == [c[4:] for c in LABEL_CASES]


def _golden(spark):
    # Rows made up for the test: one day of traffic with edge cases.
    def row(i, ts, load, flags, prov, seg, svc, cc, acct):
        return (
            f"SM{i}",
            dt.datetime.fromisoformat(ts),
            dt.date.fromisoformat(load),
            "+1555",
            flags,
            "LC",
            "STD",
            prov,
            seg,
            svc,
            cc,
            acct,
        )

    rows = [
        row(1, "2024-01-10 00:00:00", "2024-01-10", 0, 1, 2, "svc", "US", "a"),
        row(2, "2024-01-10 00:00:02.999", "2024-01-10", 0, 1, 1, None, "US", "a"),
        row(3, "2024-01-10 00:00:03", "2024-01-10", 512, 1, 6, None, "CA", "b"),
        row(4, "2024-01-10 00:00:04", "2024-01-10", 0, None, 3, None, "US", "b"),
        row(5, "2024-01-10 00:00:04", "2024-01-10", 0, 1, 9, None, "GB", "a"),
        row(6, "2024-01-10 12:00:00", "2024-01-14", 0, 1, 12, None, "US", "a"),
        row(7, "2024-01-10 23:59:59", "2024-01-13", 1, 2, None, "svc", "US", "a"),
        row(8, "2024-01-10 01:00:00", "2024-01-09", 0, 1, 30, None, "US", "a"),
        row(9, "2024-01-11 00:00:00", "2024-01-11", 0, 1, 60, None, "US", "a"),
    ]
    return spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA)


# (in_out, channel, sender type or "both", provider): totals segments, messages, service segments, service messages.
GOLDEN = [
    ("outbound", "SMS", "both", 1, (3, 2, 2, 1)),
    ("outbound", "SMS", "both", None, (3, 1, 0, 0)),
    ("outbound", "SMS", "both", -99, (3, 2, 2, 1)),
    ("outbound", "MMS", "both", 1, (6, 1, 0, 0)),
    ("outbound", "MMS", "both", -99, (6, 1, 0, 0)),
    ("outbound", "ALL", "both", 1, (6, 2, 2, 1)),
    ("outbound", "ALL", "both", None, (3, 1, 0, 0)),
    ("outbound", "ALL", "both", -99, (9, 2, 2, 1)),
    ("inbound", "SMS", "Long Code", 2, (0, 1, None, 1)),
    ("inbound", "SMS", "ALL", 2, (0, 1, 0, 1)),
    ("inbound", "SMS", "both", -99, (0, 1, 0, 1)),
    ("inbound", "ALL", "both", 2, (0, 1, 0, 1)),
    ("inbound", "ALL", "both", -99, (0, 1, 0, 1)),
]


def _expected(width=3):
    out = {}
    for io, ch, snd, prov, totals in GOLDEN:
        for s in (["Long Code", "ALL"] if snd == "both" else [snd]):
            rates = tuple(None if t is None else t / width for t in totals)
            out[(ch, s, prov, "ingress", dt.date(2024, 1, 10), width, io)] = rates
    return out


def _as_dict(df):
    return {tuple(r)[:7]: tuple(r)[7:] for r in df.collect()}


def test_golden_report(spark):
    got = peak_report(_golden(spark), [date_range("2024-01-10", "2024-01-10")], [3])
    assert df_len(got) == 24
    assert _as_dict(got) == _expected()


def df_len(df):
    return df.count()


def _total_row(df):
    return [
        tuple(r)[7:]
        for r in df.where((F.col("channel_name") == "ALL") & (F.col("phone_number_type") == "ALL"))
        .where((F.col("provider") == -99) & (F.col("in_out") == "outbound"))
        .collect()
    ]


def test_trailing_counts_a_later_load(spark):
    got = peak_report(_golden(spark), [trailing_range("2024-01-15", 5, 4)], [3])
    assert got.count() == 24
    assert _total_row(got) == [(4.0, 2 / 3, 2 / 3, 1 / 3)]


def test_inverted_range_adds_nothing(spark):
    assert peak_report(_golden(spark), [trailing_range("2024-01-15", 4, 5)], [3]).count() == 0


def test_ranges_are_independent_and_appended(spark):
    r = date_range("2024-01-10", "2024-01-10")
    twice = peak_report(_golden(spark), [r, r], [3])
    assert twice.count() == 48
    assert _total_row(twice) == [(3.0, 2 / 3, 2 / 3, 1 / 3)] * 2
    wider = peak_report(_golden(spark), [r, date_range("2024-01-10", "2024-01-11")], [3])
    assert wider.count() == 56
    day = wider.where(F.col("date") == dt.date(2024, 1, 10))
    assert sorted(_total_row(day)) == [(3.0, 2 / 3, 2 / 3, 1 / 3), (4.0, 2 / 3, 2 / 3, 1 / 3)]


def test_repeated_allowlist_ids_do_not_multiply(spark):
    ids = spark.createDataFrame([("b",), ("b",)], "id string")
    got = peak_report(_golden(spark), [date_range("2024-01-10", "2024-01-10")], [3], allowlist=ids)
    assert got.count() == 14
    assert _total_row(got) == [(3.0, 2 / 3, 0.0, 0.0)]


def test_empty_allowlist_keeps_every_account(spark):
    ids = spark.createDataFrame([], "id string")
    got = peak_report(_golden(spark), [date_range("2024-01-10", "2024-01-10")], [3], allowlist=ids)
    assert _as_dict(got) == _expected()


def test_large_allowlist_takes_the_salted_join(spark):
    from tidemark.operators.selection import keep_listed_accounts

    ids = spark.createDataFrame([("b",), ("b",), ("zz",)], "id string")
    msgs = _golden(spark)
    small = sorted(r.message_sid for r in keep_listed_accounts(msgs, ids).collect())
    salted = sorted(r.message_sid for r in keep_listed_accounts(msgs, ids, broadcast_limit=1).collect())
    assert small == salted == ["SM3", "SM4"]


def test_width_over_a_day_puts_the_day_in_one_bucket(spark):
    got = peak_report(_golden(spark), [date_range("2024-01-10", "2024-01-10")], [100000])
    rows = _total_row(got)
    # Rows 1 to 4 share the midnight bucket: 12 segments, 4 messages.
    assert rows == [(12 / 100000, 4 / 100000, 2 / 100000, 1 / 100000)]


@pytest.mark.parametrize("widths", [[0], [-5], [3.9], [], ["3"], [2**31]])
def test_bad_widths_are_rejected(widths):
    with pytest.raises(SpecError):
        normalize_widths(widths)


def test_repeated_widths_count_once():
    assert normalize_widths([3, 3, 7]) == (3, 7)


def test_listed_flag_matches_with_and_without_broadcast(spark):
    from tidemark.operators.selection import flag_listed_accounts

    ids = spark.createDataFrame([("b",), ("b",), ("zz",)], "id string")
    msgs = _golden(spark)
    small = sorted((r.message_sid, r.listed) for r in flag_listed_accounts(msgs, ids).collect())
    salted = sorted((r.message_sid, r.listed) for r in flag_listed_accounts(msgs, ids, broadcast_limit=1).collect())
    assert small == salted
    assert [m for m, hit in small if hit] == ["SM3", "SM4"]
    assert len(small) == 9
