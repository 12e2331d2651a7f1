"""Reports that set two sets of peaks side by side: periods, publication dates and providers.

The runs to compare are ranges of one plan, so the log is scanned once, and an aggregation over the finished,
small report rows puts their figures next to each other. No join of reports is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import is_outbound
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.plans import sqltext
from tidemark.plans.pipeline import RANGE_ID, peak_report
from tidemark.plans.reports import DEFAULT_AS_OF, DEFAULT_DATE_RANGES, DEFAULT_WIDTHS, load_inputs
from tidemark.plans.steps import default_selection
from tidemark.schema import REPORT_COLUMNS, REPORT_KEYS
from tidemark.spec import DATERANGE, TRAILING, DayRange, ReportSpec

MINUTE = 60
GROWTH_WIDTHS = (3, 4, 5)
GROWTH_KEYS = ["channel_name", "phone_number_type", "provider", "in_out", "m_window"]
PEAKS = [name for name in REPORT_COLUMNS if name not in REPORT_KEYS]

# Offsets (34, 19) and (19, 4) back from 2026-11-28.
PEAK_GROWTH_SQL = f"""WITH e AS ({sqltext.report_for_range("2026-10-25", "2026-11-08", "2026-11-12", GROWTH_WIDTHS)}),
l AS ({sqltext.report_for_range("2026-11-09", "2026-11-23", "2026-11-27", GROWTH_WIDTHS)}),
eg AS (SELECT {", ".join(GROWTH_KEYS)}, MAX(peak_mps) AS mps, MAX(peak_tps) AS tps FROM e GROUP BY ALL),
lg AS (SELECT {", ".join(GROWTH_KEYS)}, MAX(peak_mps) AS mps, MAX(peak_tps) AS tps FROM l GROUP BY ALL)
SELECT {", ".join(f"CASE WHEN lg.m_window IS NULL THEN eg.{k} ELSE lg.{k} END AS {k}" for k in GROWTH_KEYS)},
       eg.mps AS earlier_peak_mps, lg.mps AS later_peak_mps, lg.mps / eg.mps AS mps_growth,
       eg.tps AS earlier_peak_tps, lg.tps AS later_peak_tps
FROM eg FULL JOIN lg ON {" AND ".join(f"eg.{k} IS NOT DISTINCT FROM lg.{k}" for k in GROWTH_KEYS)}"""


def peak_growth(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    earlier: Sequence[int] = (34, 19),
    later: Sequence[int] = (19, 4),
    widths: Sequence[int] = GROWTH_WIDTHS,
) -> DataFrame:
    """How each label group's highest rates grew between two trailing periods, for capacity planning.

    Periods are day offsets back from ``as_of``. A group that one period lacks has NULL there and no growth.
    """
    spec = ReportSpec.build(TRAILING, widths, [earlier, later], as_of=as_of)
    messages, allowlist = load_inputs(spark, tables_dir)
    report = peak_report(messages, spec.ranges, spec.widths, allowlist, keep_range_id=True)

    def highest(period: int, peak: str) -> F.Column:
        return F.max(F.when(F.col(RANGE_ID) == period, F.col(peak)))

    found = report.groupBy(*GROWTH_KEYS).agg(
        highest(1, "peak_mps").alias("earlier_peak_mps"),
        highest(2, "peak_mps").alias("later_peak_mps"),
        highest(1, "peak_tps").alias("earlier_peak_tps"),
        highest(2, "peak_tps").alias("later_peak_tps"),
    )
    growth = (F.col("later_peak_mps") / F.col("earlier_peak_mps")).alias("mps_growth")
    return found.select(
        *GROWTH_KEYS, "earlier_peak_mps", "later_peak_mps", growth, "earlier_peak_tps", "later_peak_tps"
    )


REPORT_REVISIONS_SQL = f"""WITH o AS ({sqltext.report_for_range("2026-10-05", "2026-10-20", "2026-10-20", DEFAULT_WIDTHS)}),
n AS ({sqltext.report_for_range("2026-10-05", "2026-10-20", "2026-10-23", DEFAULT_WIDTHS)})
SELECT {", ".join(f"n.{k}" for k in REPORT_KEYS)},
       CASE WHEN o.m_window IS NULL THEN 'added' ELSE 'changed' END AS change,
       {", ".join(f"o.{p} AS old_{p}" for p in PEAKS)}, {", ".join(f"n.{p} AS new_{p}" for p in PEAKS)}
FROM n LEFT JOIN o ON {" AND ".join(f"n.{k} IS NOT DISTINCT FROM o.{k}" for k in REPORT_KEYS)}
WHERE o.m_window IS NULL OR {" OR ".join(f"n.{p} IS DISTINCT FROM o.{p}" for p in PEAKS)}"""


def report_revisions(
    spark: SparkSession,
    tables_dir: str,
    first_cutoff: dt.date = dt.date(2026, 10, 20),
    second_cutoff: dt.date = dt.date(2026, 10, 23),
    days: Sequence[str] = DEFAULT_DATE_RANGES[0],
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> DataFrame:
    """Published peaks that late loads changed: the report as of two load days, where its figures differ.

    ``change`` is ``added`` for a report row that only the second run has, else ``changed``.
    """
    spec = ReportSpec.build(DATERANGE, widths, [days])
    whole = spec.ranges[0]
    runs = [
        DayRange(whole.first_day, whole.last_day, min(whole.last_load_day, cutoff))
        for cutoff in (first_cutoff, second_cutoff)
    ]
    messages, allowlist = load_inputs(spark, tables_dir)
    report = peak_report(messages, runs, spec.widths, allowlist, keep_range_id=True)
    sides = [("old", 1), ("new", 2)]
    found = report.groupBy(*REPORT_KEYS).agg(
        F.min(RANGE_ID).alias("_first_run"),
        *[
            F.max(F.when(F.col(RANGE_ID) == run, F.col(peak))).alias(f"{side}_{peak}")
            for side, run in sides
            for peak in PEAKS
        ],
    )
    differs = F.lit(False)
    for peak in PEAKS:
        differs = differs | ~F.col(f"old_{peak}").eqNullSafe(F.col(f"new_{peak}"))
    added = F.col("_first_run") == 2
    return found.where(added | differs).select(
        *REPORT_KEYS,
        F.when(added, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
        *[f"{side}_{peak}" for side, _ in sides for peak in PEAKS],
    )


PROVIDER_FAILOVER_PEAKS_SQL = f"""WITH sel AS ({sqltext.selection("2026-10-05", "2026-10-20", "2026-10-23", False)}),
t AS (SELECT CAST(date_created AS DATE) AS date, {sqltext.bucket_start("60")} AS w, provider_id AS p,
             COUNT(*) AS n, COALESCE(SUM(num_segments), 0) AS s
      FROM sel WHERE in_out = 'outbound' AND provider_id IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT date, p FROM t),
c AS (SELECT a.date, a.p AS failed, b.p AS backup, t.w, SUM(t.n) AS n, SUM(t.s) AS s,
             SUM(t.n) FILTER (WHERE t.p = b.p) AS bn, SUM(t.s) FILTER (WHERE t.p = b.p) AS bs
      FROM d a JOIN d b ON a.date = b.date AND a.p <> b.p JOIN t ON t.date = a.date AND t.p IN (a.p, b.p)
      GROUP BY ALL)
SELECT date, failed AS failed_provider, backup AS backup_provider, MAX(bn) / 60.0 AS backup_peak_mps,
       MAX(n) / 60.0 AS combined_peak_mps, MAX(bs) / 60.0 AS backup_peak_tps, MAX(s) / 60.0 AS combined_peak_tps
FROM c GROUP BY ALL"""


def provider_failover_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the peak rates a backup provider would carry if it took over another provider's outbound traffic.

    Only totals per minute and provider meet, within their minute. A minute in which one of the two is silent
    carries the other's own rate, so the combined peak is the highest of shared minutes and both own peaks.
    """
    rows = default_selection(spark, tables_dir).where(is_outbound() & F.col("provider_id").isNotNull())
    minutes = rows.groupBy(
        event_day().alias("date"), bucket_start("date_created", MINUTE).alias("w_minute"), "provider_id"
    ).agg(F.count(F.lit(1)).alias("mps"), F.coalesce(F.sum("num_segments"), F.lit(0)).alias("tps"))

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.withColumnsRenamed({"provider_id": name, "mps": f"{name}_mps", "tps": f"{name}_tps"})

    def pairs(frame: DataFrame, keys: list[str]) -> DataFrame:
        return side(frame, "failed_provider").join(side(frame, "backup_provider"), keys).where(
            "failed_provider <> backup_provider"
        )

    pair = ["date", "failed_provider", "backup_provider"]
    shared = pairs(minutes, ["date", "w_minute"]).groupBy(*pair).agg(
        *[F.max(F.col(f"failed_provider_{r}") + F.col(f"backup_provider_{r}")).alias(f"shared_{r}") for r in ("mps", "tps")]
    )
    own = minutes.groupBy("date", "provider_id").agg(F.max("mps").alias("mps"), F.max("tps").alias("tps"))
    found = pairs(own, ["date"]).join(shared, pair, "left")
    peaks = []
    for rate in ("mps", "tps"):
        backup = F.col(f"backup_provider_{rate}")
        combined = F.greatest(backup, F.col(f"failed_provider_{rate}"), F.col(f"shared_{rate}"))
        peaks += [
            (backup / float(MINUTE)).alias(f"backup_peak_{rate}"),
            (combined / float(MINUTE)).alias(f"combined_peak_{rate}"),
        ]
    return found.select(*pair, *peaks)
