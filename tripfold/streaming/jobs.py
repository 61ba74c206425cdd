"""Streaming jobs.  Each ``start_*`` function returns a running query; the
caller decides on triggers and stopping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripfold.layout import AGENCY, BOOKINGS
from tripfold.plans.keyed import clean_legs
from tripfold.plans.reports import routes
from tripfold.plans.row_scope import row_days_trips
from tripfold.profiles import AGENCY_PROFILE, STRICT
from tripfold.sources.catalog import source_file_name
from tripfold.sources.uploads import delimiter_of, parse_lines
from tripfold.streaming.store import latest_value, write_batch
from tripfold.streaming.trip_state import changed_trips, wide_trips

#: Streaming state per key needs the embedded database as its store.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def start_leg_cleaning(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Booking rows -> cleaned strict legs, each row on its own; the file
    sink commits every micro-batch exactly once."""
    return (clean_legs(stream, STRICT).writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def start_row_days(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Booking rows -> row-scope day trips (stateless), exactly-once file sink."""
    return (row_days_trips(stream).writeStream.format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).outputMode("append").start())


def start_route_counts(stream: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Running leg counts per airport pair.  The aggregation state lives in
    the checkpoint; each batch writes the updated counts (update mode)."""
    counts = routes(clean_legs(stream, STRICT)).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("legs"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)

    return (counts.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).start())


def read_route_counts(spark: SparkSession, store: str) -> DataFrame:
    return latest_value(spark.read.parquet(store), ["origin", "destination"])


def start_booking_files(spark: SparkSession, folder: str, raw: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """CSV files landing in ``folder`` -> one raw table of the 28 text columns
    plus ``file_name``.  The file source records processed files in the
    checkpoint; a file is always read whole within one micro-batch, so its
    first line, the header that tells the delimiter, is in the same batch.
    Every other line gives one row: missing fields are NULL, surplus ones go."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.load(folder).select(F.col("value").alias("line"), source_file_name().alias("file_name"),
                                       F.col("_metadata.file_block_start").alias("_block"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Lines are numbered in file order inside a split, so a file's header is
        # the lowest of its first split.
        placed = batch.withColumn("_at", F.monotonically_increasing_id())
        heads = (placed.where("_block = 0").groupBy(F.col("file_name").alias("_f"))
                       .agg(F.min(F.struct("_at", "line")).alias("_head")))
        data = (placed.join(heads, placed["file_name"] == heads["_f"]).where(F.col("_at") != F.col("_head._at"))
                      .withColumn("delimiter", delimiter_of(F.col("_head.line"))))
        write_batch(parse_lines(data, BOOKINGS.columns), raw, batch_id)

    return (lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).start())


def read_raw_bookings(spark: SparkSession, raw: str) -> DataFrame:
    return spark.read.parquet(raw).drop("_batch")


def start_agency_trips(stream: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Keep agency trips current while rows arrive in any order.

    The legs of each passenger key are streaming state in the checkpoint.  A
    batch reads only what its rows touch and writes the trips it changed, and
    the starts of trips that these replace, as its version of the store.
    Readers take each trip's latest version (:func:`read_agency_trips`)."""
    trips = changed_trips(clean_legs(stream, AGENCY_PROFILE), AGENCY, AGENCY_PROFILE.gap_hours)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, store, batch_id)

    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:  # a query keeps the settings that it starts with
        return trips.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint).start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)


def read_agency_trips(spark: SparkSession, store: str) -> DataFrame:
    latest = latest_value(spark.read.parquet(store), [*AGENCY.key, "first"])
    return wide_trips(latest.where("NOT removed"), AGENCY)
