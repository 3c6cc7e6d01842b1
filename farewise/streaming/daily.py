"""Daily series and headlines maintained as receipts arrive.

A ride enters a series when its receipt arrives.  Everything else about the ride (details,
upfront row, chosen quote, previous ride, first offer) is there by then, so it is worked out
once and written as the *ride context*, partitioned by date, with a narrow list of each ride's
date beside it.  For each micro-batch of receipts:

* the list gives the dates that the receipts belong to, and only these dates of the context are read;
* the scored rides go to a log with one folder for each batch, so a replayed batch replaces what
  its first try wrote, and a receipt that comes twice counts once;
* the rows of the touched dates are added up again from the log and replace those in the output
  table.  A late receipt restates its own date, and no date appears twice.

A restart continues from the checkpoint and uses the context that is there.  Rides that were
added to the tables since enter once the context is written anew (``refresh``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from farewise.functions.money import zero
from farewise.operators import offers, rides, scoring
from farewise.operators.spillover import is_recovery
from farewise.plans.context import FareData
from farewise.plans.daily import FLAGS, flag_aggs, series_columns, with_daily_flags, with_rates
from farewise.plans.spillover import HEADLINE_COLUMNS, headline
from farewise.plans.storage import publish, published, rebalanced, write_date_partitions
from farewise.sources.tables import read_table_stream
from farewise.streaming.changelog import compacting_sink, current_rows

# Keys and flags of each grain, as in the batch series.
GRAINS = {
    "country": (["createddate", "country"], FLAGS),
    "city": (["createddate", "country", "city_bucket"], FLAGS[1:]),
}
# What scores and flags need to know of a ride before its receipt is there.
CONTEXT = {
    "string": ["rideid", "country", "area_code", "upfrontscenario", "dropoffatdestination"],
    "date": ["createddate", "prev_createddate"],
    "decimal(12,2)": ["pc_value", "pc_vat", "pc_surcharge", "ride_surcharge", "ride_intercitysurcharge", "prev_outstandingbalance"],
    "decimal(9,6)": ["pc_surgemultiplier", "pc_discriminationmultiplier", "ride_surgemultiplier", "ride_discriminationmultiplier"],
    "boolean": ["pickup_mismatch"],
}
CONTEXT_SCHEMA = ", ".join(f"{column} {kind}" for kind, columns in CONTEXT.items() for column in columns)


def ride_context(data: FareData, start: dt.date, end: dt.date) -> DataFrame:
    """In-scope rides of ``[start, end]`` with upfront row, chosen quote, previous balance and pickup check."""
    t, cfg = data.tables, data.cfg
    keys = rides.market_rides(t, start, end, cfg)
    upfront = t.upfront.filter(F.col("originalestimatefare").isNotNull())
    ctx = keys.join(upfront, "rideid").join(rides.latest_quote(keys, t.quotes), "rideid")
    lo = start - dt.timedelta(days=cfg.alert_lookback_days)
    prev = data.history(lo, end, rides_from=start).select("rideid", "prev_outstandingbalance", "prev_createddate")
    ctx = ctx.join(prev, "rideid", "left")
    return offers.with_pickup_check(ctx, data.first_offers(start, end), cfg).select(*[c for columns in CONTEXT.values() for c in columns])


def stored_context(data: FareData, work_path: str, start: dt.date, end: dt.date, refresh: bool = False) -> str:
    """The folder of the ride context under ``work_path``; it is written if there is none yet, or to ``refresh`` it."""
    place = f"{work_path.rstrip('/')}/context"
    known = published(data.spark, place)
    if known is not None and not refresh:
        return known[1]
    folder = uuid.uuid4().hex
    context = ride_context(data, start, end)
    rebalanced(context, "createddate").write.partitionBy("createddate").parquet(f"{place}/{folder}/rides")
    data.spark.read.schema(CONTEXT_SCHEMA).parquet(f"{place}/{folder}/rides").select("rideid", "createddate").write.parquet(f"{place}/{folder}/dates")
    publish(data.spark, place, 0 if known is None else known[0] + 1, folder)
    return f"{place}/{folder}"


def restating_sink(
    data: FareData,
    context_path: str,
    work_path: str,
    output_path: str,
    score: Callable[[DataFrame], DataFrame],
    restate: Callable[[DataFrame], DataFrame],
    date_column: str,
    compact_every: int = 50,
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that scores the rides of a batch of receipts and restates their dates.

    ``score`` turns rides with context and receipt into the rows to keep; ``restate`` adds up all
    kept rows of a date into the rows of the output table.
    """
    log, snapshots = f"{work_path.rstrip('/')}/rides", f"{work_path.rstrip('/')}/snapshots"
    keep = compacting_sink(log, ["rideid"], snapshots, compact_every, partition_by="createddate")

    def write(receipts: DataFrame, batch_id: int) -> None:
        spark = receipts.sparkSession
        dates = spark.read.parquet(f"{context_path}/dates")
        days = [r[0] for r in receipts.select("rideid").join(dates, "rideid").select("createddate").distinct().collect()]
        if not days:
            return
        touched = F.col("createddate").isin(days)
        context = spark.read.schema(CONTEXT_SCHEMA).parquet(f"{context_path}/rides").filter(touched)
        arrived = scoring.with_score(context.join(rides.receipts_renamed(receipts), "rideid"), data.cfg)
        keep(score(arrived).repartition("createddate"), batch_id)
        write_date_partitions(restate(current_rows(spark, log, ["rideid"], snapshots, touched)), output_path, date_column)

    return write


def daily_kpi_stream(
    data: FareData,
    receipts_path: str,
    output_path: str,
    checkpoint_path: str,
    work_path: str,
    start: dt.date,
    end: dt.date,
    max_files_per_trigger: int | None = None,
    grain: str = "country",
    refresh: bool = False,
) -> DataStreamWriter:
    """The configured stream from a folder of receipt files to the daily series table at ``output_path``.

    ``grain`` is ``country`` (the market series with its spillover rate) or
    ``city`` (major cities by name, the rest of each market as Others).
    ``work_path`` holds the ride context and the rides that have arrived.
    """
    keys, names = GRAINS[grain]

    def score(arrived: DataFrame) -> DataFrame:
        recovery = is_recovery(zero("prev_outstandingbalance"), F.col("cancellationfine"), data.cfg)
        flagged = with_daily_flags(arrived.withColumn("spillover_recovery", recovery), data.cfg)
        return flagged.select("rideid", *keys, *names)

    def restate(kept: DataFrame) -> DataFrame:
        return with_rates(kept.groupBy(*keys).agg(*flag_aggs(names)), names).select(*keys, *series_columns(names))

    return _receipt_stream(data, receipts_path, checkpoint_path, max_files_per_trigger, restating_sink(
        data, stored_context(data, work_path, start, end, refresh), work_path, output_path, score, restate, "createddate"
    ))


def net_shock_stream(
    data: FareData,
    receipts_path: str,
    output_path: str,
    checkpoint_path: str,
    work_path: str,
    start: dt.date,
    end: dt.date,
    max_files_per_trigger: int | None = None,
    refresh: bool = False,
) -> DataStreamWriter:
    """The configured stream from a folder of receipt files to the daily net shock headline at ``output_path``.

    Each ride's previous ride counts if it is at most 30 days before the ride's own date, as in
    that date's headline, however late the receipt arrives.
    """

    def score(arrived: DataFrame) -> DataFrame:
        near = F.col("prev_createddate").between(F.date_sub("createddate", data.cfg.alert_lookback_days), F.col("createddate"))
        recovery = is_recovery(F.when(near, F.col("prev_outstandingbalance")), F.col("cancellationfine"), data.cfg)
        return arrived.select("rideid", "createddate", "country", "fare_diff", recovery.alias("spillover_recovery"))

    return _receipt_stream(data, receipts_path, checkpoint_path, max_files_per_trigger, restating_sink(
        data, stored_context(data, work_path, start, end, refresh), work_path, output_path, score, lambda kept: headline(kept, data), "report_date"
    ))


def _receipt_stream(data: FareData, path: str, checkpoint_path: str, max_files_per_trigger: int | None, sink) -> DataStreamWriter:
    receipts = read_table_stream(data.spark, path, "ride_receipts", max_files_per_trigger)
    return receipts.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(sink)


def _table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The output table at ``path``; before any ride has arrived, it is empty."""
    kinds = {"createddate": "date", "report_date": "date", "country": "string", "city_bucket": "string", "currency": "string"}
    typed = [f"{c} {kinds.get(c, 'decimal(12,2)' if c.startswith(('pct_', 'excess_', 'avg_')) else 'bigint')}" for c in columns]
    try:
        return spark.read.schema(", ".join(typed)).parquet(path).select(*columns)
    except AnalysisException:
        return spark.createDataFrame([], ", ".join(typed))


def daily_kpi_table(spark: SparkSession, output_path: str, grain: str = "country") -> DataFrame:
    """The current row of every day and segment seen so far."""
    keys, names = GRAINS[grain]
    return _table(spark, output_path, [*keys, *series_columns(names)])


def net_shock_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The current headline of every date and market seen so far."""
    return _table(spark, output_path, HEADLINE_COLUMNS)
