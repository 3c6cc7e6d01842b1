"""Shared inputs of the reports: the tables, the date span and the scored rides.

``FareData`` builds each shared frame once per date range.  The frames are
lazy DataFrames; ``share_scored`` writes the scored rides as a table, from which
all further reports on the same ``FareData`` read them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.operators import flags, offers, rides, scoring, spillover
from farewise.plans.storage import output_path, write_date_partitions
from farewise.sources.tables import RideTables, load_tables


# Default date of reports while there are no rides at all.
NO_RIDES = dt.date(1970, 1, 1)


def as_date(value: dt.date | str | None) -> dt.date | None:
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class ReportCalendar:
    """The dates a daily run works with, all derived from the run date ``T``.

    ``report_date`` is ``D = T - 1``; ``day_before``, ``week_before`` and
    ``four_weeks_before`` are the day, week and 28-day comparison dates; the
    7-day and 28-day baselines end the day before ``D``; ``digest_start``
    opens the 29-day digest window; the lookbacks are where the search for a
    passenger's previous ride starts for the alert and for the summary.
    """

    run_date: dt.date
    report_date: dt.date
    day_before: dt.date
    week_before: dt.date
    four_weeks_before: dt.date
    baseline7_start: dt.date
    baseline28_start: dt.date
    baseline_end: dt.date
    digest_start: dt.date
    alert_lookback_start: dt.date
    summary_lookback_start: dt.date


def report_calendar(run_date, cfg: FareConfig = DEFAULT_CONFIG) -> ReportCalendar:
    """Every date of a daily run for run date ``T``; no clock is read."""
    t = as_date(run_date)
    d = t - dt.timedelta(days=1)

    def back(n: int) -> dt.date:
        return d - dt.timedelta(days=n)

    return ReportCalendar(
        run_date=t, report_date=d, day_before=back(1), week_before=back(7), four_weeks_before=back(28),
        baseline7_start=back(7), baseline28_start=back(28), baseline_end=back(1), digest_start=back(28),
        alert_lookback_start=back(cfg.alert_lookback_days), summary_lookback_start=back(cfg.summary_lookback_days),
    )


class FareData:
    """The ride tables of one location plus the frames every report derives from them."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        cfg: FareConfig = DEFAULT_CONFIG,
        tables: RideTables | None = None,
    ):
        """Tables are read from the Parquet folder ``location``, unless ``tables`` are given.

        With ``tables`` (for example from ``sources.load_catalog_tables``),
        ``location`` only names the data set: it keys the default output folders
        of jobs.
        """
        self.spark = spark
        self.location = location
        self.cfg = cfg
        self.tables: RideTables = tables if tables is not None else load_tables(spark, location)
        self._cache: dict[tuple, DataFrame] = {}
        self._shared: tuple[str, dt.date, dt.date] | None = None
        self._facts: tuple[str, StructType, dt.date, dt.date] | None = None

    @cached_property
    def span(self) -> tuple[dt.date, dt.date]:
        """First and last business date of ride_details, as they are when this object first needs them.

        Without any dated ride both are ``NO_RIDES``, a date on which every report is empty.
        """
        row = self.tables.details.agg(F.min("createddate"), F.max("createddate")).first()
        return row[0] or NO_RIDES, row[1] or NO_RIDES

    def window(self, start=None, end=None) -> tuple[dt.date, dt.date]:
        """A date range; a missing bound defaults to the first or last date in the data."""
        start, end = as_date(start), as_date(end)
        if start is None or end is None:
            lo, hi = self.span
            start = lo if start is None else start
            end = hi if end is None else end
        return start, end

    def report_date(self, day=None) -> dt.date:
        """Report date ``D``; defaults to the last business date in the data."""
        day = as_date(day)
        return self.span[1] if day is None else day

    # Scored rides -------------------------------------------------------------------------

    def scored(self, start, end, dedupe: bool = True) -> DataFrame:
        """Rides in scope over ``[start, end]`` with their quote and score columns (wide).

        They are read from the shared table where it covers the dates, else
        scored from the ride tables.  The table holds one quote per ride, so
        reports that count every matching quote (``dedupe=False``) never read it.
        """
        key = ("scored", start, end, dedupe)
        if key not in self._cache:
            df = rides.rides_with_quote(self.tables, start, end, self.cfg, dedupe=dedupe)
            self._cache[key] = scoring.with_score(df, self.cfg)
        fresh = self._cache[key]
        if not dedupe or self._shared is None:
            return fresh
        path, first, last = self._shared
        if start < first or end > last:
            return fresh
        table = self.spark.read.schema(fresh.schema).parquet(path)
        return table.filter(F.col("createddate").between(F.lit(start), F.lit(end))).select(*fresh.columns)

    def share_scored(self, start, end, path: str | None = None) -> DataFrame:
        """Score the rides of ``[start, end]`` once and write them, with all their inputs, for the reports to read.

        The table is partitioned by business date, so a daily report reads its
        own days and columns only and joins neither quotes nor receipts again.
        Without a ``path`` it gets a new folder under the session's shared
        folder.  Returns the scored rides as read from the table.
        """
        self._shared = None
        rides_scored = self.scored(start, end)
        # Only a folder that is used again can hold dates that lost their rides.
        days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)] if path else None
        path = path or f"{output_path(self.spark, self.location, 'shared_scored_rides')}/{uuid.uuid4().hex}"
        write_date_partitions(rides_scored, path, "createddate", large=True, dates=days)
        self.use_scored(path, start, end)
        return self.scored(start, end)

    def use_scored(self, path: str, start, end) -> None:
        """Read scored rides dated ``[start, end]`` from a table that ``share_scored`` wrote, perhaps in another run."""
        self._shared = (path, as_date(start), as_date(end))

    def use_facts(self, path: str, schema: StructType, start, end) -> None:
        """Let the daily reports read the ride facts stored at ``path`` for ``[start, end]`` (see ``plans.ride_facts``)."""
        self._facts = (path, schema, as_date(start), as_date(end))

    def stored_facts(self, start: dt.date, end: dt.date) -> DataFrame | None:
        """The stored facts of the rides of ``[start, end]``, or None where they don't cover the range."""
        if self._facts is None:
            return None
        path, schema, first, last = self._facts
        if start < first or end > last:
            return None
        return rides.in_window(self.spark.read.schema(schema).parquet(path), start, end)

    def flagged(self, start, end, base: DataFrame | None = None) -> DataFrame:
        """Scored rides with gap components, multiplier, surcharge and trip flags."""
        df = self.scored(start, end) if base is None else base
        df = scoring.with_components(df)
        df = flags.with_multiplier_flags(df, self.cfg)
        df = flags.with_surcharge_flags(df)
        return flags.with_trip_flags(df)

    def first_offers(self, start, end) -> DataFrame:
        return offers.first_offer(offers.offer_events(self.tables.events, start, end, self.cfg))

    def with_pickup(self, df: DataFrame, start, end) -> DataFrame:
        return offers.with_pickup_check(df, self.first_offers(start, end), self.cfg)

    def caused(self, start, end) -> DataFrame:
        """Flagged rides with the pickup check: everything the cause ladders read."""
        return self.with_pickup(self.flagged(start, end), start, end)

    def history(self, lo, hi, rides_from=None) -> DataFrame:
        """Previous ride of every market ride with a business date in ``[lo, hi]``.

        The search for a previous ride covers all of ``[lo, hi]``; with
        ``rides_from`` only the rides dated from then on are returned, so a
        report on a few days does not carry the whole lookback into its join.
        """
        prev = spillover.previous_ride(spillover.lookback_rides(self.tables, lo, hi, self.cfg))
        if rides_from is not None:
            prev = prev.filter(F.col("createddate") >= F.lit(as_date(rides_from)))
        return prev

    def with_recovery(self, df: DataFrame, lo, hi, window_days: int | None = None, rides_from=None) -> DataFrame:
        """Attach the previous balance and recovery flag to ``df``, whose rides are dated ``rides_from`` or later."""
        return spillover.with_recovery(df, self.history(lo, hi, rides_from), self.cfg, window_days)


def open_data(spark: SparkSession, source, cfg: FareConfig = DEFAULT_CONFIG) -> "FareData":
    """The ride data of a report: ``source`` is a Parquet folder, or a ``FareData`` already built
    (for example over catalog tables, ``FareData(spark, "name", tables=load_catalog_tables(...))``)."""
    if isinstance(source, FareData):
        return source
    return FareData(spark, source, cfg)


# Reference SQL (DuckDB) ------------------------------------------------------------------
#
# The SQL below states the same rules independently of the DataFrame code, as
# chains of CTEs over views named after the tables.  Tests run each query's
# SQL in DuckDB and compare it with the Spark result.  Defaults match the
# DataFrame functions: the date range is the whole span of ride_details and the
# report date is its last date.


def sql_rate(count: str, total: str, places: int = 2) -> str:
    """round(100 x count / total, places) half away from zero, in integer arithmetic."""
    units = f"(CAST({count} AS HUGEINT) * {10 ** (places + 2)})"
    den = f"CAST(NULLIF({total}, 0) AS HUGEINT)"
    return f"CAST(CAST((2 * {units} + {den}) // (2 * {den}) AS DECIMAL(38,0)) / {10**places} AS DECIMAL(12,{places}))"


def sql_mean(total: str, n: str, places: int = 2) -> str:
    """round(total / n, places) half away from zero for a two-place decimal total, in integer arithmetic."""
    units = f"(CAST(({total}) * 100 AS HUGEINT) * {10 ** max(places - 2, 0)})"
    den = f"(CAST(NULLIF({n}, 0) AS HUGEINT) * {10 ** max(2 - places, 0)})"
    q = f"((2 * abs({units}) + {den}) // (2 * {den}))"
    return f"CAST(CAST(sign({units}) * {q} AS DECIMAL(38,0)) / {10**places} AS DECIMAL(12,{places}))"


SQL_PARAMS = """params AS (
  SELECT min(createddate) AS start_d, max(createddate) AS end_d, max(createddate) AS report_d FROM ride_details
)"""

SQL_MARKET_AREAS = """market_areas AS (
  SELECT area_code, country_code AS country FROM service_areas WHERE country_code IN ('SA', 'JO')
)"""


def sql_scored_ctes(where: str = "d.createddate BETWEEN p.start_d AND p.end_d", dedupe: bool = True, keep_null_totals: bool = False) -> str:
    """CTEs ending in ``scored``: rides in scope, their quote, the gap, its parts and the flags."""
    rank = (
        "row_number() OVER (PARTITION BY q.rideid ORDER BY q.actualdatetime DESC NULLS LAST, q.uniqueid)"
        if dedupe else "1"
    )
    value = "pc_value" if keep_null_totals else "coalesce(pc_value, 0)"
    total = "totalamountwithtax" if keep_null_totals else "coalesce(totalamountwithtax, 0)"
    return f"""{SQL_PARAMS},
{SQL_MARKET_AREAS},
in_scope AS (
  SELECT d.rideid, d.passengerid, d.area_code, d.request_service, d.created, d.createddate, d.modeofpayment,
         d.cardflag, d.outstandingbalance, d.surcharge AS ride_surcharge,
         d.intercitysurcharge AS ride_intercitysurcharge, d.surgemultiplier AS ride_surge,
         d.discriminationmultiplier AS ride_pd, a.country
  FROM ride_details d JOIN market_areas a ON a.area_code = d.area_code CROSS JOIN params p
  WHERE d.boarded IS NOT NULL AND {where}
),
quote_rank AS (
  SELECT q.*, {rank} AS rn
  FROM price_checks q JOIN in_scope r ON q.rideid = r.rideid AND lower(q.servicefilter) = lower(r.request_service)
),
spine AS (
  SELECT r.*, u.upfrontscenario, u.dropoffatdestination, u.additionaltimevalue, u.scaleddistance,
         u.appliedestimatefare, u.originalestimatefare, u.chargingdistancesource, u.chargingtimesource,
         u.taximeterfare, u.chargingfare, u.taximeterformula,
         rr.ridevalue, rr.vatonridevalue, rr.surcharge AS receipt_surcharge, rr.vatonsurcharge,
         rr.intercitysurcharge AS receipt_intercitysurcharge, rr.vatonintercitysurcharge, rr.cancellationfine,
         rr.vatoncancellationfine, rr.ridehailingsurcharge, rr.vatonridehailingsurcharge, rr.discount,
         rr.vatondiscount, rr.totalamountwithtax, rr.waitingcharges, rr.vatonwaitingcharges
  FROM in_scope r JOIN ride_upfront u ON u.rideid = r.rideid JOIN ride_receipts rr ON rr.rideid = r.rideid
  WHERE u.originalestimatefare IS NOT NULL
),
quoted AS (
  SELECT s.*, q.uniqueid AS pc_uniqueid, q.area_code AS pc_area_code, q.value AS pc_value, q.vat AS pc_vat,
         q.surcharge AS pc_surcharge, q.surgemultiplier AS pc_surge, q.discriminationmultiplier AS pc_pd,
         q.pickuplat AS pc_lat, q.pickuplong AS pc_lng, q.basefare AS pc_basefare,
         CAST(round(coalesce(q.surcharge, 0) * CASE WHEN s.country = 'SA' THEN 1.15 ELSE 1.00 END, 2) AS DECIMAL(12,2)) AS surcharge_gross
  FROM spine s JOIN quote_rank q ON q.rideid = s.rideid AND q.rn = 1
),
s1 AS (
  SELECT *,
    CAST(round({value} + coalesce(pc_vat, 0) + surcharge_gross, 2) AS DECIMAL(12,2)) AS pricecheck_shown,
    CAST(round({total} + coalesce(discount, 0) + coalesce(vatondiscount, 0), 2) AS DECIMAL(12,2)) AS normalized_receipt,
    CAST(round(coalesce(waitingcharges, 0) + coalesce(vatonwaitingcharges, 0) + coalesce(cancellationfine, 0)
               + coalesce(vatoncancellationfine, 0), 2) AS DECIMAL(12,2)) AS non_issue
  FROM quoted
),
s2 AS (SELECT *, CAST(round(normalized_receipt - pricecheck_shown, 2) AS DECIMAL(12,2)) AS fare_diff FROM s1),
s3 AS (SELECT *, CAST(round(fare_diff - non_issue, 2) AS DECIMAL(12,2)) AS residual FROM s2),
scored AS (
  SELECT *,
    CASE WHEN fare_diff = 0 THEN 'matched'
         WHEN abs(fare_diff) <= 0.01 THEN 'rounding'
         WHEN fare_diff > 0.01 AND residual <= 0.01 THEN 'increase_non_issue'
         WHEN fare_diff > 0.01 THEN 'increase_pricing'
         WHEN fare_diff < -0.01 THEN 'decrease_pricing'
         ELSE 'unclassified' END AS issue_type,
    CAST(round(coalesce(ridevalue, 0) + coalesce(vatonridevalue, 0) - coalesce(pc_value, 0), 2) AS DECIMAL(12,2)) AS d_ridevalue,
    CAST(round(coalesce(ridehailingsurcharge, 0) + coalesce(vatonridehailingsurcharge, 0) - coalesce(pc_vat, 0), 2) AS DECIMAL(12,2)) AS d_hailing,
    CAST(round(coalesce(receipt_surcharge, 0) + coalesce(vatonsurcharge, 0) + coalesce(receipt_intercitysurcharge, 0)
               + coalesce(vatonintercitysurcharge, 0) - surcharge_gross, 2) AS DECIMAL(12,2)) AS d_surcharge,
    coalesce(pc_surge IS NOT NULL AND ride_surge IS NOT NULL AND round(pc_surge, 4) <> round(ride_surge, 4), false) AS surge_rounded,
    coalesce(pc_pd IS NOT NULL AND ride_pd IS NOT NULL AND round(pc_pd, 4) <> round(ride_pd, 4), false) AS pd_rounded,
    coalesce(abs(pc_surge - ride_surge) > 0.001, false) AS surge_tolerance,
    coalesce(abs(pc_pd - ride_pd) > 0.001, false) AS pd_tolerance,
    round(coalesce(pc_surge, 0), 4) <> round(coalesce(ride_surge, 0), 4) AS surge_zero_filled,
    round(coalesce(pc_pd, 0), 4) <> round(coalesce(ride_pd, 0), 4) AS pd_zero_filled,
    coalesce(lower(upfrontscenario) = 'withina' AND lower(dropoffatdestination) = 'true', false) AS within_a_dest,
    coalesce(lower(dropoffatdestination) = 'true', false) AS at_dest,
    coalesce(scaleddistance > 0, false) AS scaled,
    coalesce(additionaltimevalue > 0.01, false) AS additional_time,
    coalesce(round(appliedestimatefare, 2) <> round(originalestimatefare, 2), false) AS reestimated
  FROM s3
)"""


SQL_FIRST_OFFER_CTE = """offers AS (
  SELECT id, triggered_at, location_lat, location_lng FROM ride_events CROSS JOIN params p
  WHERE event_name = 'ride_offered' AND triggered_at IS NOT NULL
    AND triggered_at >= CAST(p.start_d AS TIMESTAMP) AND triggered_at < CAST(p.end_d + 2 AS TIMESTAMP)
    AND location_lat IS NOT NULL AND location_lng IS NOT NULL
    AND location_lat BETWEEN -90 AND 90 AND location_lng BETWEEN -180 AND 180
    AND NOT (location_lat = 0 AND location_lng = 0)
),
first_offer AS (
  SELECT id, triggered_at, location_lat, location_lng FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY triggered_at, location_lat, location_lng) AS rn FROM offers
  ) WHERE rn = 1
)"""


def sql_previous_ride_cte(lo: str, hi: str, name: str = "prev_ride") -> str:
    """``name``: every market ride with a date in [lo, hi] and its passenger's previous ride there."""
    return f"""{name}_base AS (
  SELECT d.rideid, d.passengerid, d.created, d.createddate, d.outstandingbalance
  FROM ride_details d JOIN market_areas a ON a.area_code = d.area_code CROSS JOIN params p
  WHERE d.createddate BETWEEN {lo} AND {hi}
),
{name} AS (
  SELECT rideid, passengerid,
    CASE WHEN passengerid IS NULL THEN NULL ELSE lag(rideid) OVER w END AS prev_rideid,
    CASE WHEN passengerid IS NULL THEN NULL ELSE lag(outstandingbalance) OVER w END AS prev_balance_raw,
    CASE WHEN passengerid IS NULL THEN NULL ELSE lag(created) OVER w END AS prev_created,
    CASE WHEN passengerid IS NULL THEN NULL ELSE lag(createddate) OVER w END AS prev_createddate
  FROM {name}_base
  WINDOW w AS (PARTITION BY passengerid ORDER BY created ASC NULLS FIRST, rideid)
)"""
