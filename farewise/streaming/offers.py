"""Each ride's first valid driver offer, tracked from the event stream.

The filter is the batch one: ``ride_offered`` events with valid coordinates,
triggered in ``[start, end + 2 days)``.  The first offer is the minimum of
``(triggered_at, lat, lng)`` per ride id, kept as streaming aggregation state
(one small row per ride, checkpointed with the query).  Events may arrive in
any order and any number of times: a minimum does not depend on either, so the
result after all events equals the batch result.

No watermark is set: a watermark would drop events that arrive later than its
delay, and the output must not depend on arrival order.  The state therefore
holds one row per ride of the window; a long-running job is started per window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farewise.config import DEFAULT_CONFIG, FareConfig
from farewise.operators import offers
from farewise.sources.tables import read_table_stream
from farewise.streaming.changelog import changelog_sink, current_rows

OFFER_COLUMNS = ["id", "triggered_at", "location_lat", "location_lng"]


def first_offer_updates(events: DataFrame, start: dt.date | None, end: dt.date | None, cfg: FareConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming first offer per ride id; in update mode each batch emits the rides it touched."""
    return offers.first_offer(offers.offer_events(events, start, end, cfg))


def first_offer_stream(
    spark: SparkSession,
    events_path: str,
    output_path: str,
    checkpoint_path: str,
    start: dt.date | None,
    end: dt.date | None,
    cfg: FareConfig = DEFAULT_CONFIG,
    max_files_per_trigger: int | None = None,
) -> DataStreamWriter:
    """The configured (not started) stream from the event folder to the first-offer changelog at ``output_path``."""
    events = read_table_stream(spark, events_path, "ride_events", max_files_per_trigger)
    return (
        first_offer_updates(events, start, end, cfg)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(changelog_sink(output_path))
    )


def first_offer_table(spark: SparkSession, output_path: str, snapshot_path: str | None = None) -> DataFrame:
    """The current first offer of every ride seen so far (from the newest compacted snapshot, if given)."""
    return current_rows(spark, output_path, ["id"], snapshot_path).select(*OFFER_COLUMNS)
