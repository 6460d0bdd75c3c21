"""Structured Streaming jobs over folders of arriving files.

Each job is a named query with its own checkpoint folder (kept apart from the
output), runs with ``availableNow`` so a call processes everything present
and stops, and resumes from its checkpoint on the next call without
recounting or skipping files. Running state (counts, presence, windows) is
Spark's checkpointed state store; outputs go through the replay-safe writers
of :mod:`fieldwork.streaming.tables`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fieldwork.functions.time import micros_between
from fieldwork.operators.joins import broadcast_if_small
from fieldwork.operators.spatial import ZoneIndex, zones_containing
from fieldwork.plans.cases import preference, preferred_row, version_id
from fieldwork.streaming.tables import (keep_greatest, latest_snapshot, merge_into, query_id, read_keyed_table,
                                        snapshot_writer)

# ---------------------------------------------------------------------------
# sources
# ---------------------------------------------------------------------------


# Files that wait are taken together up to this size, so a backlog is read by many tasks in few batches.
BYTES_PER_BATCH = 256 << 20


def _batch_limit(files_per_batch: int | None) -> tuple[str, int]:
    return ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)


def stream_csv(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = 1,
               header: bool = True, multiline: bool = True, null_value: str | None = None,
               line_sep: str = "\n") -> DataFrame:
    """CSV files arriving in ``folder``, parsed with a declared schema.

    A batch takes ``files_per_batch`` files, or with None ``BYTES_PER_BATCH`` of them.

    Quoted fields may span lines (free text with line breaks), so files are
    parsed whole; quotes inside quoted fields are doubled. The line separator
    is stated (``"\\r\\n"`` for such exports) rather than guessed, so a carriage
    return inside a quoted value is kept. With ``null_value`` only that marker
    reads as null and a quoted empty field stays empty text.
    """
    reader = (spark.readStream.schema(schema).option("header", header).option("multiLine", multiline)
              .option("quote", '"').option("escape", '"').option(*_batch_limit(files_per_batch))
              .option("lineSep", line_sep))
    if null_value is not None:
        reader = reader.option("nullValue", null_value).option("emptyValue", "")
    return reader.csv(folder)


def stream_parquet(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``, ``files_per_batch`` or else ``BYTES_PER_BATCH`` of them per batch."""
    return spark.readStream.schema(schema).option(*_batch_limit(files_per_batch)).parquet(folder)


def run_until_idle(writer: DataStreamWriter, name: str, checkpoint_dir: str) -> None:
    """Start a named, checkpointed query, process all available input, and stop."""
    query = (writer.queryName(name).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------------------
# running counts with complete snapshots
# ---------------------------------------------------------------------------


def running_counts(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All-time row count per key combination (nulls are a group), kept as streaming state."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def count_snapshots_job(spark: SparkSession, input_dir: str, schema: str, keys: Sequence[str], out_dir: str,
                        checkpoint_dir: str, name: str, files_per_batch: int = 1,
                        null_value: str | None = None) -> DataFrame:
    """Running counts per key over arriving CSV files; the complete result is snapshotted after each batch.

    Returns the latest snapshot.
    """
    counts = running_counts(stream_csv(spark, input_dir, schema, files_per_batch, null_value=null_value), keys)
    writer = counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out_dir, SNAPSHOT_NULL))
    run_until_idle(writer, name, checkpoint_dir)
    key_schema = ", ".join(f"`{k}` string" for k in keys)
    return latest_snapshot(spark, out_dir, f"{key_schema}, n bigint", SNAPSHOT_NULL)


# Null marker in snapshot files, so that an empty key stays distinct from a null key.
SNAPSHOT_NULL = "\\N"


# ---------------------------------------------------------------------------
# upserted tables
# ---------------------------------------------------------------------------


def _resolve_case_versions(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("case_id").agg(F.max(preference(rows.columns)).alias("_best"))
    return best.select(*preferred_row(F.col("_best"), rows.schema))


def case_latest_state_job(spark: SparkSession, input_dir: str, schema: str, target_dir: str,
                          checkpoint_dir: str, name: str = "case_latest_state", files_per_batch: int = 1,
                          null_value: str | None = None) -> DataFrame:
    """Keep one current row per case, merging each batch of exports into a keyed table.

    Two keyed tables live under ``target_dir``: ``current`` (one row per case,
    all source columns, the preferred version) and ``versions`` (one row per
    case and version fingerprint). Both merges are decided by content, so the
    result does not depend on arrival order and a replayed batch changes
    nothing; no case's history is ever gathered into a single row. Returns the
    current rows with their number of distinct versions.
    """
    stream = stream_csv(spark, input_dir, schema, files_per_batch, null_value=null_value)
    current_dir, versions_dir = f"{target_dir.rstrip('/')}/current", f"{target_dir.rstrip('/')}/versions"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch, query = batch.persist(), query_id(spark, checkpoint_dir)
        try:
            merge_into(batch.select("case_id", version_id(batch.columns).alias("_version")), batch_id, versions_dir,
                       DataFrame.distinct, query)
            merge_into(batch, batch_id, current_dir, _resolve_case_versions, query)
        finally:
            batch.unpersist()

    run_until_idle(stream.writeStream.foreachBatch(upsert), name, checkpoint_dir)
    versions = read_keyed_table(spark, versions_dir, "case_id string, _version bigint", DataFrame.distinct)
    counts = versions.groupBy(F.col("case_id").alias("_case")).agg(F.count(F.lit(1)).alias("versions"))
    current = read_keyed_table(spark, current_dir, stream.schema, _resolve_case_versions)
    return current.join(counts, F.col("case_id").eqNullSafe(F.col("_case"))).drop("_case")


def upserted_aggregate_job(spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], monotone: str,
                           target_dir: str, checkpoint_dir: str, name: str) -> DataFrame:
    """Run a streaming aggregation in update mode, upserting changed rows into a keyed table.

    ``monotone`` is a column that only grows for a key across batches (a
    running count), so the merge keeps the row with the largest value and a
    replayed batch changes nothing. A new checkpoint folder counts all files in
    the input again, so these must still be there.
    """
    newest = keep_greatest([monotone], keys)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch, batch_id, target_dir, newest, query_id(spark, checkpoint_dir))

    run_until_idle(aggregated.writeStream.outputMode("update").foreachBatch(upsert), name, checkpoint_dir)
    return read_keyed_table(spark, target_dir, aggregated.schema, newest)


SWIPE_SCHEMA = "emp_id bigint, name string, device_id bigint, timings string"


def presence_board(swipes: DataFrame, devices: DataFrame) -> DataFrame:
    """Per person: latest valid in/out swipe by time ('out' wins a tie), whether inside, and swipe count."""
    from fieldwork.plans.attendance import swipe_time

    readers = broadcast_if_small(devices.select("device_id", "status"))
    valid = (swipes.select("emp_id", "device_id", swipe_time().alias("ts"))
             .filter(F.col("ts").isNotNull())
             .join(readers, "device_id")
             .filter(F.col("status").isin("in", "out")))
    last = F.max(F.struct(F.col("ts"), (F.col("status") == "out").alias("_out"), F.col("status")))
    return (valid.groupBy("emp_id").agg(last.alias("_last"), F.count(F.lit(1)).alias("swipes"))
            .select("emp_id", F.col("_last.ts").alias("last_ts"), F.col("_last.status").alias("last_status"),
                    (F.col("_last.status") == "in").alias("inside"), "swipes"))


def presence_board_job(spark: SparkSession, swipes_dir: str, devices: DataFrame, target_dir: str,
                       checkpoint_dir: str, name: str = "swipe_presence",
                       files_per_batch: int | None = None) -> DataFrame:
    """Streaming presence board kept as a table upserted by person.

    The reader table is a small static dimension joined to every batch.
    """
    board = presence_board(stream_parquet(spark, swipes_dir, SWIPE_SCHEMA, files_per_batch), devices)
    return upserted_aggregate_job(spark, board, ["emp_id"], "swipes", target_dir, checkpoint_dir, name)


PING_SCHEMA = ("device_id string, event_time timestamp_ntz, received_at timestamp_ntz, "
               "device_location_lat double, device_location_lng double, accuracy_m double, provider string")

# Rows whose event time is older than the newest seen minus this may be dropped.
LATENESS = "2 hours"


def _as_instant(wall_clock):
    """A wall-clock ``timestamp_ntz`` as the instant it names in UTC (exact, zone-independent)."""
    return F.timestamp_micros(micros_between(_epoch(), wall_clock))


def _as_wall_clock(instant):
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def _epoch():
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def zone_hourly_counts(pings: DataFrame, index: ZoneIndex, lateness: str = LATENESS) -> DataFrame:
    """Pings per zone per hour of event time, with a watermark that bounds window state.

    Watermarks need zoned timestamps, so the wall-clock event time is carried
    as the instant it names in UTC and turned back into wall-clock time at the end.
    """
    timed = pings.withColumn("_event", _as_instant(F.col("event_time"))).withWatermark("_event", lateness)
    located = zones_containing(timed, index, F.col("device_location_lng"), F.col("device_location_lat"))
    return (located.select("_event", F.explode("zones").alias("zone_id"))
            .groupBy(F.window("_event", "1 hour").alias("w"), "zone_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("zone_id", _as_wall_clock(F.col("w.start")).alias("window_start"), "n"))


def zone_hourly_counts_job(spark: SparkSession, pings_dir: str, index: ZoneIndex, target_dir: str,
                           checkpoint_dir: str, name: str = "zone_hourly",
                           files_per_batch: int | None = None) -> DataFrame:
    """Streaming hourly zone counts, upserted by (zone, hour) into a keyed table.

    Lateness is judged against earlier batches only, so the files of one batch may arrive in any order.
    """
    counts = zone_hourly_counts(stream_csv(spark, pings_dir, PING_SCHEMA, files_per_batch, header=False,
                                           multiline=False), index)
    return upserted_aggregate_job(spark, counts, ["zone_id", "window_start"], "n", target_dir, checkpoint_dir, name)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of the streaming jobs
# ---------------------------------------------------------------------------

PRESENCE_BOARD_SQL = """
WITH v AS (
  SELECT s.emp_id, d.status, try_strptime(rtrim(s.timings), '%Y-%m-%d %H:%M:%S') AS ts
  FROM badge_swipes s JOIN badge_devices d ON s.device_id = d.device_id
  WHERE regexp_full_match(rtrim(s.timings), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(rtrim(s.timings), '%Y-%m-%d %H:%M:%S') IS NOT NULL AND d.status IN ('in', 'out'))
SELECT emp_id, max(ts) AS last_ts, arg_max(status, (ts, status = 'out')) AS last_status,
       arg_max(status, (ts, status = 'out')) = 'in' AS inside, CAST(count(*) AS BIGINT) AS swipes
FROM v GROUP BY emp_id
"""

RUNNING_PRODUCT_COUNTS_SQL = "SELECT product, CAST(count(*) AS BIGINT) AS n FROM support_cases GROUP BY product"
