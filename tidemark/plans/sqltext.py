"""Shared fragments of the equivalent SQL that tests run in DuckDB.

Each query module states, beside its Spark code, a standalone SQL text that
computes the same result over views named ``message_log``,
``account_allowlist`` and ``report_specs``.  Tests compare the two.  These
fragments are the parts many of those texts share.
"""

from __future__ import annotations

# Channel, sender type and direction of a message row.
LABELS = """
    CASE WHEN called LIKE '%:%' THEN split_part(called, ':', 1)
         WHEN (flags & 512) <> 0 THEN 'MMS'
         ELSE 'SMS' END AS channel_name,
    CASE WHEN called LIKE '%:%' THEN 'Channel Number'
         WHEN (flags & 2048) <> 0 THEN 'Alpha Sender'
         WHEN (flags & 4096) <> 0 THEN 'Short Code'
         WHEN from_type = 'LC' AND from_category = 'TF' THEN 'Toll Free'
         ELSE 'Long Code' END AS phone_number_type,
    CASE WHEN (flags & 1) = 0 THEN 'outbound' ELSE 'inbound' END AS in_out"""

ALLOWED = """(NOT EXISTS (SELECT 1 FROM account_allowlist)
         OR account_sid IN (SELECT id FROM account_allowlist))"""


def selection(first: str, last: str, load_last: str, allowlist: bool) -> str:
    """Rows of one date range (event days first..last, loads first..load_last)."""
    where = [
        f"CAST(date_created AS DATE) BETWEEN DATE '{first}' AND DATE '{last}'",
        f"data_load_date BETWEEN DATE '{first}' AND DATE '{load_last}'",
        "to_cc IN ('US', 'CA')",
    ]
    if allowlist:
        where.append(ALLOWED)
    return f"SELECT *, {LABELS}\n  FROM message_log\n  WHERE " + "\n    AND ".join(where)


def widths_table(widths) -> str:
    return "(VALUES " + ", ".join(f"({int(w)})" for w in widths) + ") AS wt(m_window)"


def bucket_start(width: str = "m_window") -> str:
    sod = "(hour(date_created) * 3600 + minute(date_created) * 60 + second(date_created))"
    return f"CAST(CAST(date_created AS DATE) AS TIMESTAMP) + to_seconds(({sod} // {width}) * {width})"


def bucket_totals(source: str, widths, extra_keys: str = "", extra_measures: str = "") -> str:
    """Totals per bucket group over the rows of ``source`` (a subquery name)."""
    return f"""
  SELECT {extra_keys}channel_name, phone_number_type, provider_id AS provider, 'ingress' AS ingress_egress,
         CAST(m_window AS INTEGER) AS m_window, CAST(date_created AS DATE) AS date,
         {bucket_start()} AS w_minute, in_out,
         CAST(COALESCE(SUM(num_segments), 0) AS BIGINT) AS segments,
         CAST(COUNT(*) AS BIGINT) AS messages,
         CAST(SUM(CASE WHEN messaging_app_sid IS NULL THEN 0 ELSE num_segments END) AS BIGINT)
           AS messaging_service_segments,
         CAST(COUNT(messaging_app_sid) AS BIGINT) AS messaging_service_messages{extra_measures}
  FROM {source} CROSS JOIN {widths_table(widths)}
  GROUP BY ALL"""


def levels(source: str, extra_keys: str = "", measures=None) -> str:
    """The eight subtotal levels over bucket totals in ``source``."""
    measures = measures or [
        "segments",
        "messages",
        "messaging_service_segments",
        "messaging_service_messages",
    ]
    sums = ",\n         ".join(
        f"CAST(CASE WHEN GROUPING(ch, snd, prov) = 0 THEN SUM({m}) ELSE COALESCE(SUM({m}), 0) END AS BIGINT) AS {m}"
        for m in measures
    )
    return f"""
  SELECT {extra_keys}CAST(GROUPING(ch, snd, prov) AS INTEGER) AS level,
         CASE WHEN GROUPING(ch) = 1 THEN 'ALL' ELSE ch END AS channel_name,
         CASE WHEN GROUPING(snd) = 1 THEN 'ALL' ELSE snd END AS phone_number_type,
         CASE WHEN GROUPING(prov) = 1 THEN CAST(-99 AS BIGINT) ELSE prov END AS provider,
         ingress_egress, m_window, date, w_minute, in_out,
         {sums}
  FROM (SELECT *, channel_name AS ch, phone_number_type AS snd, provider AS prov FROM {source}) lv_in
  GROUP BY {extra_keys}ingress_egress, m_window, date, w_minute, in_out, CUBE(ch, snd, prov)"""


def peaks(source: str, extra_keys: str = "") -> str:
    return f"""
  SELECT {extra_keys}channel_name, phone_number_type, provider, ingress_egress, date, m_window, in_out,
         CAST(MAX(segments) AS DOUBLE) / m_window AS peak_tps,
         CAST(MAX(messages) AS DOUBLE) / m_window AS peak_mps,
         CAST(MAX(messaging_service_segments) AS DOUBLE) / m_window AS messaging_service_peak_tps,
         CAST(MAX(messaging_service_messages) AS DOUBLE) / m_window AS messaging_service_peak_mps
  FROM {source}
  GROUP BY {extra_keys}channel_name, phone_number_type, provider, ingress_egress, date, m_window, in_out"""


def report_for_range(first: str, last: str, load_last: str, widths, allowlist: bool = True) -> str:
    """The full peak report of one date range as a standalone query."""
    return f"""WITH sel AS ({selection(first, last, load_last, allowlist)}),
b AS ({bucket_totals("sel", widths)}),
lv AS ({levels("b")})
{peaks("lv")}"""
