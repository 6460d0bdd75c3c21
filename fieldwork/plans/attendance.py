"""Attendance from badge swipes.

A swipe is usable when its reader is known and its time text, with trailing
blanks removed, is a real ``yyyy-MM-dd HH:mm:ss`` time. A reader's status says
whether a swipe is an entry (``in``) or an exit (``out``), compared exactly.
Per person, swipes are ordered by time, then entry before exit, then reader;
an entry directly followed by an exit is a session, dated by its entry, so a
night shift that leaves after midnight belongs to the day it started.

Every ordered step runs per (person, day) with a small stitching table between
days (see :mod:`fieldwork.operators.sequence`), so one very busy badge never
serialises the job, and the reader table is broadcast only after a size check.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.text import remove_pattern, row_to_text, split_item
from fieldwork.functions.time import epoch_seconds, parse_wall_clock, seconds_between, trim_trailing_blanks
from fieldwork.functions.udf import flat_map_rows, per_value
from fieldwork.operators.joins import broadcast_if_small, zip_by_rank
from fieldwork.operators.sequence import time_chunks, with_global_row_number, with_neighbours
from fieldwork.session import scratch_path
from fieldwork.sinks.files import write_lines, write_report
from fieldwork.sources.files import read_csv_with_header, read_lines
from fieldwork.sources.jdbc import Database, read_table, read_table_ranges
from fieldwork.tables import load_table

ENTRY, EXIT = "in", "out"


# ---------------------------------------------------------------------------
# DataFrame-level steps
# ---------------------------------------------------------------------------

def swipe_time(timings: str = "timings"):
    """The typed swipe time, or null when the text is not a real time."""
    return parse_wall_clock(trim_trailing_blanks(F.col(timings)))


def valid_swipes(swipes: DataFrame, devices: DataFrame) -> DataFrame:
    """Swipes on known readers with a parseable time, with the reader's status as stored."""
    readers = broadcast_if_small(devices.select("device_id", "status"))
    typed = (swipes.select("emp_id", "name", "device_id", swipe_time().alias("ts"))
             .filter(F.col("ts").isNotNull()))
    return (typed.join(readers, "device_id")
            .select("emp_id", "name", "device_id", "status", "ts", F.to_date("ts").alias("work_date")))


def directed_swipes(valid: DataFrame) -> DataFrame:
    """Distinct entries and exits with their number of exact copies, and an entry-before-exit rank.

    Copies are collapsed map-side before any ordering, so a burst of repeated
    swipes never piles up in one task. Sessions depend only on the distinct
    swipes: of repeated entries only the last can pair, of repeated exits only
    the first.
    """
    return distinct_with_copies(valid.filter(F.col("status").isin(ENTRY, EXIT))) \
        .withColumn("_exit_rank", (F.col("status") == EXIT).cast("int"))


def distinct_with_copies(valid: DataFrame) -> DataFrame:
    cols = ["emp_id", "name", "device_id", "status", "ts", "work_date"]
    return valid.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


_PAIR_ORDER = ["ts", "_exit_rank", "device_id"]
_PAIR_CARRY = ["name", "status"]


def with_swipe_neighbours(directed: DataFrame, prev: str | None, next: str | None) -> DataFrame:
    chunked = time_chunks(directed, ["emp_id"], "ts")
    return with_neighbours(chunked, by=["emp_id"], chunk="_chunk", order=_PAIR_ORDER,
                           carry=_PAIR_CARRY, prev=prev, next=next)


def pair_sessions(valid: DataFrame) -> DataFrame:
    """Entries directly followed by an exit of the same person."""
    seq = with_swipe_neighbours(directed_swipes(valid), prev=None, next="_next")
    nxt = F.col("_next")
    return (seq.filter((F.col("status") == ENTRY) & (nxt["status"] == EXIT))
            .select("emp_id", "name", "work_date", F.col("ts").alias("in_ts"), nxt["ts"].alias("out_ts"),
                    seconds_between(F.col("ts"), nxt["ts"]).alias("seconds")))


def daily_totals(sessions: DataFrame) -> DataFrame:
    """One row per person and entry date: session count, time inside, first entry, last exit.

    A single aggregation with partial (map-side) combining; no row-number joins.
    """
    return (sessions.groupBy("emp_id", "work_date")
            .agg(F.max("name").alias("name"),
                 F.count(F.lit(1)).alias("sessions"),
                 F.sum("seconds").alias("inside_seconds"),
                 F.min("in_ts").alias("first_in"),
                 F.max("out_ts").alias("last_out"))
            .withColumn("span_seconds", seconds_between(F.col("first_in"), F.col("last_out"))))


def report_rows(daily: DataFrame) -> DataFrame:
    """Time inside, span and time outside (span minus inside) per person per day."""
    return daily.select("emp_id", "name", "work_date", "inside_seconds", "span_seconds",
                        (F.col("span_seconds") - F.col("inside_seconds")).alias("outside_seconds"))


def attendance_report_frame(swipes: DataFrame, devices: DataFrame) -> DataFrame:
    return report_rows(daily_totals(pair_sessions(valid_swipes(swipes, devices))))


def rejected_swipes(swipes: DataFrame, devices: DataFrame) -> DataFrame:
    """Swipes the attendance job cannot use, with the first reason that applies."""
    readers = broadcast_if_small(devices.select(F.col("device_id").alias("_reader"), "status"))
    joined = swipes.join(readers, swipes["device_id"] == readers["_reader"], "left")
    reason = (F.when(swipe_time().isNull(), "bad_time")
              .when(F.col("_reader").isNull(), "unknown_device")
              .when(~F.coalesce(F.col("status").isin(ENTRY, EXIT), F.lit(False)), "no_direction"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("emp_id", "name", "device_id", "timings", "reason"))


def unpaired_swipes(valid: DataFrame) -> DataFrame:
    """Entries and exits that are part of no session, one row per swipe (copies included).

    Of a run of identical swipes at most one copy pairs; the others are listed.
    """
    seq = with_swipe_neighbours(directed_swipes(valid), prev="_prev", next="_next")
    paired = (((F.col("status") == ENTRY) & (F.col("_next")["status"] == EXIT))
              | ((F.col("status") == EXIT) & (F.col("_prev")["status"] == ENTRY)))
    left = F.col("_copies") - F.coalesce(paired, F.lit(False)).cast("long")
    return (seq.filter(left > 0)
            .select("emp_id", "device_id", "status", "ts", "work_date",
                    F.explode(F.array_repeat(F.lit(1), left.cast("int"))).alias("_one"))
            .drop("_one"))


def swipe_gaps(valid: DataFrame) -> DataFrame:
    """Seconds since the same person's previous swipe; null for a person's first swipe.

    Computed over distinct swipes; each extra copy of a swipe follows its twin
    with a gap of zero.
    """
    distinct = time_chunks(distinct_with_copies(valid), ["emp_id"], "ts")
    seq = with_neighbours(distinct, by=["emp_id"], chunk="_chunk", order=["ts", "status", "device_id"],
                          carry=["name"], prev="_prev", next=None)
    rows = seq.select("emp_id", "device_id", "status", "ts", F.col("_prev")["ts"].alias("_before"),
                      F.posexplode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy", "_one"))
    prev_ts = F.when(F.col("_copy") == 0, F.col("_before")).otherwise(F.col("ts"))
    return rows.select("emp_id", "device_id", "status", "ts", prev_ts.alias("prev_ts"),
                       seconds_between(prev_ts, F.col("ts")).alias("gap_seconds"))


def literal_pairing(valid: DataFrame) -> DataFrame:
    """The k-th entry of everyone paired with the k-th exit of everyone, by time."""
    order = ["ts", "emp_id", "device_id", "name"]
    entries = with_global_row_number(valid.filter(F.col("status") == ENTRY), order, "k")
    exits = with_global_row_number(valid.filter(F.col("status") == EXIT), order, "k")
    return (zip_by_rank(entries.alias("i"), exits.alias("o"), "k")
            .select("k", F.col("i.emp_id").alias("emp_id"), F.col("i.name").alias("name"),
                    F.col("i.work_date").alias("work_date"), F.col("i.ts").alias("in_ts"),
                    F.col("o.emp_id").alias("out_emp_id"), F.col("o.ts").alias("out_ts"),
                    seconds_between(F.col("i.ts"), F.col("o.ts")).alias("seconds")))


def reader_swipe_match(swipes: DataFrame, devices: DataFrame, keep_readers: bool,
                       keep_swipes: bool) -> DataFrame:
    """Readers matched with swipes by reader id, as an inner, left, right or full match.

    Every swipe side is streamed against the broadcast reader table, so the
    busiest reader never lands in one task; readers without swipes come from an
    anti join against the (map-side de-duplicated) reader ids seen in swipes.
    """
    readers = devices.select("device_id", "status")
    sw = swipes.select(F.col("device_id").alias("swipe_device_id"), "emp_id", "name",
                       trim_trailing_blanks(F.col("timings")).alias("timings"))
    small = broadcast_if_small(readers)
    cond = sw["swipe_device_id"] == small["device_id"]
    cols = ["device_id", "status", "swipe_device_id", "emp_id", "name", "timings"]
    matched = sw.join(small, cond, "left" if keep_swipes else "inner").select(*cols)
    if not keep_readers:
        return matched
    seen = sw.select(F.col("swipe_device_id").alias("device_id")).distinct()
    lonely = (readers.join(seen, "device_id", "left_anti")
              .select("device_id", "status", F.lit(None).cast("bigint").alias("swipe_device_id"),
                      F.lit(None).cast("bigint").alias("emp_id"), F.lit(None).cast("string").alias("name"),
                      F.lit(None).cast("string").alias("timings")))
    return matched.unionByName(lonely)


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "badge_swipes"), load_table(spark, data_dir, "badge_devices")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_swipes(*_inputs(spark, data_dir))


def attendance_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable swipe with its reader's status, typed time and date."""
    return _valid(spark, data_dir)


def attendance_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry/exit sessions per person, dated by the entry."""
    return pair_sessions(_valid(spark, data_dir))


def attendance_daily_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First entry, last exit and span per person per day, over paired sessions."""
    return (daily_totals(pair_sessions(_valid(spark, data_dir)))
            .select("emp_id", "name", "work_date", "first_in", "last_out", "span_seconds"))


def attendance_daily_inside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and total time inside per person per day."""
    return (daily_totals(pair_sessions(_valid(spark, data_dir)))
            .select("emp_id", "name", "work_date", "sessions", "inside_seconds"))


def attendance_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time inside, span and time outside per person per day, from Parquet tables."""
    return attendance_report_frame(*_inputs(spark, data_dir))


def attendance_swipe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return swipe_gaps(_valid(spark, data_dir))


def attendance_swipe_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable swipes per person per day, exact copies included."""
    return _valid(spark, data_dir).groupBy("work_date", "emp_id").agg(F.count(F.lit(1)).alias("n"))


def attendance_rejected_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_swipes(*_inputs(spark, data_dir))


def attendance_literal_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    return literal_pairing(_valid(spark, data_dir))


def attendance_unpaired_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpaired_swipes(_valid(spark, data_dir))


def attendance_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with sessions and time inside/outside per person per calendar month."""
    report = attendance_report_frame(*_inputs(spark, data_dir))
    month = F.format_string("%04d-%02d", F.year("work_date"), F.month("work_date"))
    return (report.groupBy("emp_id", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.sum("inside_seconds").alias("inside_seconds"),
                 F.sum("outside_seconds").alias("outside_seconds"))
            .withColumn("inside_hours", F.col("inside_seconds") / F.lit(3600.0))
            .withColumn("outside_hours", F.col("outside_seconds") / F.lit(3600.0)))


def device_swipe_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    swipes, devices = _inputs(spark, data_dir)
    return reader_swipe_match(swipes, devices, keep_readers=True, keep_swipes=False)


def device_swipe_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    swipes, devices = _inputs(spark, data_dir)
    return reader_swipe_match(swipes, devices, keep_readers=False, keep_swipes=True)


def device_swipe_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    swipes, devices = _inputs(spark, data_dir)
    return reader_swipe_match(swipes, devices, keep_readers=True, keep_swipes=True)


def swipe_global_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable swipes numbered 1, 2, ... in one global time order."""
    valid = _valid(spark, data_dir)
    numbered = with_global_row_number(
        valid, [F.col("ts"), F.col("emp_id"), F.col("device_id"), F.col("status").asc_nulls_first(),
                F.col("name").asc_nulls_first()])
    return numbered.select("row_number", "emp_id", "device_id", "status", "ts")


def device_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swipes and distinct people per reader per hour of the day."""
    return (_valid(spark, data_dir)
            .groupBy("device_id", "status", F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("emp_id").alias("people")))


# A standard working day, in seconds, for the overtime report.
STANDARD_DAY_SECONDS = 8 * 3600


def overtime_days(report: DataFrame, standard_seconds: int = STANDARD_DAY_SECONDS) -> DataFrame:
    """Report days where time inside exceeds a standard day, with the excess."""
    return (report.filter(F.col("inside_seconds") > standard_seconds)
            .select("emp_id", "name", "work_date", "inside_seconds",
                    (F.col("inside_seconds") - F.lit(standard_seconds)).alias("overtime_seconds")))


def attendance_overtime_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a person spent more than a standard day inside, for payroll follow-up."""
    return overtime_days(attendance_report_frame(*_inputs(spark, data_dir)))


# A reader-day below this share of the reader's median day is flagged.
FAULT_SHARE = 0.2
# Where fewer swipes than this are usual, a quiet day is chance and says nothing about the reader.
FAULT_LEAST_USUAL = 10


def reader_fault_days(valid: DataFrame, share: float = FAULT_SHARE,
                      least_usual: int = FAULT_LEAST_USUAL) -> DataFrame:
    """Per reader and day: swipes, the reader's median for that weekday, their ratio, and whether it looks faulty.

    A reader has a row for every day since its first swipe on which any reader
    was used, so a dead door shows with no swipes. Comparing like weekdays keeps
    quiet weekends unflagged. ``ratio`` is null where the median is zero.
    """
    seen = valid.groupBy("device_id", "work_date").agg(F.count(F.lit(1)).alias("n"))
    # One date per calendar day at most, whatever the number of swipes.
    days = valid.select("work_date").distinct().agg(F.collect_list("work_date")).scalar()
    since = seen.groupBy("device_id").agg(F.min("work_date").alias("_first")).withColumn("_days", days)
    open_days = since.select("device_id", F.explode(
        F.filter("_days", lambda day: day >= F.col("_first"))).alias("work_date"))
    daily = (open_days.join(seen, ["device_id", "work_date"], "left")
             .select("device_id", "work_date", F.coalesce("n", F.lit(0)).alias("n"),
                     F.weekday("work_date").alias("_weekday")))
    usual = (daily.groupBy("device_id", "_weekday")
             .agg(F.percentile_approx("n", 0.5, 10000).cast("bigint").alias("usual_n")))
    return (daily.join(usual, ["device_id", "_weekday"])
            .select("device_id", "work_date", "n", "usual_n", F.try_divide("n", "usual_n").alias("ratio"),
                    ((F.col("usual_n") >= least_usual) & (F.col("n") < F.lit(share) * F.col("usual_n"))).alias("suspect")))


def attendance_reader_fault_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a reader took far fewer swipes than is usual for the weekday: doors to check."""
    return reader_fault_days(_valid(spark, data_dir))


# Control characters, which a log line must not hold.
CONTROL_CHARACTERS = r"[\x00-\x1F\x7F]"


def log_lines(valid: DataFrame) -> DataFrame:
    """Swipes as text lines: epoch seconds, person, reader, status and name with a tab between them."""
    fields = valid.select(epoch_seconds(F.col("ts")).alias("epoch"), "emp_id", "device_id",
                          *[remove_pattern(F.col(c), CONTROL_CHARACTERS).alias(c) for c in ("status", "name")])
    return fields.select(row_to_text(fields.columns, "\t").alias("line"))


def swipe_log_lines(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Usable swipes written as text lines for a log system; returns the lines as read back, with their time."""
    path = out_path or scratch_path(spark, "swipe-log")
    write_lines(log_lines(_valid(spark, data_dir)), path)
    return (read_lines(spark, path)
            .select(split_item(F.col("value"), "\t", 0).cast("bigint").alias("epoch"), F.col("value").alias("line")))


def pseudonymized(valid: DataFrame, key: bytes) -> DataFrame:
    """Swipes without names, where a ``person`` token stands for ``emp_id``.

    The token is a keyed hash (HMAC-SHA-256), so it can neither be turned back nor
    found by trying every id without ``key``. The key travels inside the function,
    not as a literal, which would show in query plans and event logs.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")

    def token(emp_id: str) -> str:
        return hmac.digest(key, emp_id.encode(), "sha256").hex()

    person = per_value(token, "string")(F.coalesce(F.col("emp_id").cast("string"), F.lit("")))
    return valid.select(person.alias("person"), "device_id", "status", "ts")


# First hour of each shift of the day; the last one runs into the next morning.
SHIFT_STARTS = {"early": 6, "late": 14, "night": 22}


def seconds_per_shift(in_ts: datetime, out_ts: datetime) -> Iterator[tuple[str, int]]:
    """The time from ``in_ts`` to ``out_ts`` divided among the daily shifts, over any number of days."""
    starts = list(SHIFT_STARTS.values())
    for (shift, start), end in zip(SHIFT_STARTS.items(), [*starts[1:], starts[0] + 24]):
        def worked(moment: datetime) -> int:
            days, second = divmod(int((moment - datetime(1970, 1, 1, start)).total_seconds()), 86400)
            return days * (end - start) * 3600 + min(second, (end - start) * 3600)
        yield shift, worked(out_ts) - worked(in_ts)


def shift_time(sessions: DataFrame,
               rule: Callable[[datetime, datetime], Iterable[tuple[str, int]]] = seconds_per_shift) -> DataFrame:
    """Seconds per person, entry date and shift, where ``rule`` turns one session into (shift, seconds) pairs."""
    def split(session) -> list[dict]:
        return [{"emp_id": session.emp_id, "work_date": session.work_date, "shift": shift, "seconds": seconds}
                for shift, seconds in rule(session.in_ts, session.out_ts)]

    parts = flat_map_rows(sessions.select("emp_id", "work_date", "in_ts", "out_ts"), split,
                          "emp_id bigint, work_date date, shift string, seconds bigint")
    return (parts.groupBy("emp_id", "work_date", "shift").agg(F.sum("seconds").alias("seconds"))
            .filter(F.col("seconds") > 0))


def attendance_shift_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time inside per person, day and work shift, for payroll."""
    return shift_time(pair_sessions(_valid(spark, data_dir)))


def peak_headcount(sessions: DataFrame) -> DataFrame:
    """Per day with new sessions: people who came in, most people inside at one moment, and the first such moment.

    Arrivals and departures are summed per second, so a day has at most 86,400 rows
    to put in order. Who stays overnight is carried over by each day's net change, a
    table with one row per calendar day.
    """
    starts = sessions.select("work_date", "emp_id", F.col("work_date").cast("timestamp_ntz").alias("at")).distinct()
    visitors = starts.groupBy("work_date").agg(F.count("*").alias("visitors"))
    moves = (sessions.select(F.col("in_ts").alias("at"), F.lit(1).alias("change"))
             .unionByName(sessions.select(F.col("out_ts").alias("at"), F.lit(-1).alias("change")))
             .unionByName(starts.select("at", F.lit(0).alias("change"))))
    moves = moves.groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    overnight = moves.groupBy("day").agg(F.sum("change").alias("net")).select(
        "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    inside = moves.withColumn("inside", F.sum("change").over(so_far)).join(F.broadcast(overnight), "day")
    peak = F.min(F.struct((-F.col("inside") - F.col("before")).alias("fewer"), "at"))
    return (inside.groupBy("day").agg(peak.alias("peak")).join(visitors, F.col("day") == F.col("work_date"))
            .select("work_date", "visitors", (-F.col("peak.fewer")).alias("peak"), F.col("peak.at").alias("peak_ts")))


def attendance_peak_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most people inside at the same moment per day, for fire safety and desk planning."""
    return peak_headcount(pair_sessions(_valid(spark, data_dir)))


def session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile session length per person (mergeable sketch)."""
    q = F.percentile_approx("seconds", [0.5, 0.9], 10000)
    return (pair_sessions(_valid(spark, data_dir)).groupBy("emp_id")
            .agg(F.count(F.lit(1)).alias("sessions"), q.alias("_q"))
            .select("emp_id", "sessions", F.col("_q")[0].cast("bigint").alias("p50_seconds"),
                    F.col("_q")[1].cast("bigint").alias("p90_seconds")))


def run_attendance_job(spark: SparkSession, db: Database, swipes_table: str, devices_table: str,
                       report_path: str, num_partitions: int = 8) -> DataFrame:
    """The whole job: read swipes and readers from the database, build the report, write one CSV.

    Swipes are read in parallel ``emp_id`` ranges; the report is written as a
    single CSV file with a header, ordered by person and date, and returned as
    read back from that file (the database is read once).
    """
    swipes = read_table_ranges(spark, db, swipes_table, "emp_id", num_partitions, lower_case_names=True)
    devices = read_table(spark, db, devices_table, lower_case_names=True)
    report = attendance_report_frame(swipes, devices)
    write_report(report, report_path, order_by=["emp_id", "work_date"])
    return read_csv_with_header(spark, report_path, schema=REPORT_SCHEMA)


REPORT_SCHEMA = ("emp_id bigint, name string, work_date date, inside_seconds bigint, span_seconds bigint, "
                 "outside_seconds bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests
# ---------------------------------------------------------------------------

VALID_SWIPES_SQL = """
SELECT s.emp_id, s.name, s.device_id, d.status,
       try_strptime(rtrim(s.timings), '%Y-%m-%d %H:%M:%S') AS ts,
       CAST(try_strptime(rtrim(s.timings), '%Y-%m-%d %H:%M:%S') AS DATE) AS work_date
FROM badge_swipes s JOIN badge_devices d ON s.device_id = d.device_id
WHERE regexp_full_match(rtrim(s.timings), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND try_strptime(rtrim(s.timings), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

SESSIONS_SQL = f"""
WITH valid AS ({VALID_SWIPES_SQL}),
seq AS (
  SELECT *, lead(status) OVER w AS next_status, lead(ts) OVER w AS next_ts
  FROM valid WHERE status IN ('in', 'out')
  WINDOW w AS (PARTITION BY emp_id ORDER BY ts, status = 'out', device_id, name NULLS FIRST)
)
SELECT emp_id, name, work_date, ts AS in_ts, next_ts AS out_ts,
       CAST(date_diff('second', ts, next_ts) AS BIGINT) AS seconds
FROM seq WHERE status = 'in' AND next_status = 'out'
"""

DAILY_TOTALS_SQL = f"""
SELECT emp_id, max(name) AS name, work_date, CAST(count(*) AS BIGINT) AS sessions,
       CAST(sum(seconds) AS BIGINT) AS inside_seconds, min(in_ts) AS first_in, max(out_ts) AS last_out,
       CAST(date_diff('second', min(in_ts), max(out_ts)) AS BIGINT) AS span_seconds
FROM ({SESSIONS_SQL}) GROUP BY emp_id, work_date
"""

ATTENDANCE_REPORT_SQL = f"""
SELECT emp_id, name, work_date, inside_seconds, span_seconds, span_seconds - inside_seconds AS outside_seconds
FROM ({DAILY_TOTALS_SQL})
"""

DAILY_SPAN_SQL = f"SELECT emp_id, name, work_date, first_in, last_out, span_seconds FROM ({DAILY_TOTALS_SQL})"

DAILY_INSIDE_SQL = f"SELECT emp_id, name, work_date, sessions, inside_seconds FROM ({DAILY_TOTALS_SQL})"

SWIPE_COUNTS_SQL = f"""
SELECT work_date, emp_id, CAST(count(*) AS BIGINT) AS n FROM ({VALID_SWIPES_SQL}) GROUP BY work_date, emp_id
"""

SWIPE_GAPS_SQL = f"""
SELECT emp_id, device_id, status, ts, prev_ts, CAST(date_diff('second', prev_ts, ts) AS BIGINT) AS gap_seconds
FROM (SELECT *, lag(ts) OVER (PARTITION BY emp_id ORDER BY ts, status NULLS FIRST, device_id, name NULLS FIRST) AS prev_ts
      FROM ({VALID_SWIPES_SQL}))
"""

REJECTED_SWIPES_SQL = """
SELECT emp_id, name, device_id, timings, reason FROM (
  SELECT s.*, CASE
    WHEN s.timings IS NULL
      OR NOT regexp_full_match(rtrim(s.timings), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      OR try_strptime(rtrim(s.timings), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
    WHEN d.device_id IS NULL THEN 'unknown_device'
    WHEN d.status IS NULL OR d.status NOT IN ('in', 'out') THEN 'no_direction' END AS reason
  FROM badge_swipes s LEFT JOIN badge_devices d ON s.device_id = d.device_id)
WHERE reason IS NOT NULL
"""

LITERAL_PAIRING_SQL = f"""
WITH valid AS ({VALID_SWIPES_SQL}),
i AS (SELECT *, row_number() OVER (ORDER BY ts, emp_id, device_id, name NULLS FIRST) AS k FROM valid WHERE status = 'in'),
o AS (SELECT *, row_number() OVER (ORDER BY ts, emp_id, device_id, name NULLS FIRST) AS k FROM valid WHERE status = 'out')
SELECT CAST(i.k AS BIGINT) AS k, i.emp_id, i.name, i.work_date, i.ts AS in_ts, o.emp_id AS out_emp_id,
       o.ts AS out_ts, CAST(date_diff('second', i.ts, o.ts) AS BIGINT) AS seconds
FROM i JOIN o ON i.k = o.k
"""

MONTHLY_SUMMARY_SQL = f"""
SELECT emp_id, strftime(work_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS days,
       CAST(sum(inside_seconds) AS BIGINT) AS inside_seconds, CAST(sum(outside_seconds) AS BIGINT) AS outside_seconds,
       sum(inside_seconds) / 3600.0 AS inside_hours, sum(outside_seconds) / 3600.0 AS outside_hours
FROM ({ATTENDANCE_REPORT_SQL}) GROUP BY emp_id, strftime(work_date, '%Y-%m')
"""

_READER_SWIPE_COLUMNS = """d.device_id, d.status, s.device_id AS swipe_device_id, s.emp_id, s.name,
       rtrim(s.timings) AS timings"""

READER_SWIPE_LEFT_SQL = f"SELECT {_READER_SWIPE_COLUMNS} FROM badge_devices d LEFT JOIN badge_swipes s ON d.device_id = s.device_id"
READER_SWIPE_RIGHT_SQL = f"SELECT {_READER_SWIPE_COLUMNS} FROM badge_devices d RIGHT JOIN badge_swipes s ON d.device_id = s.device_id"
READER_SWIPE_FULL_SQL = f"SELECT {_READER_SWIPE_COLUMNS} FROM badge_devices d FULL JOIN badge_swipes s ON d.device_id = s.device_id"

UNPAIRED_SWIPES_SQL = f"""
WITH valid AS ({VALID_SWIPES_SQL}),
seq AS (
  SELECT *, lead(status) OVER w AS next_status, lag(status) OVER w AS prev_status
  FROM valid WHERE status IN ('in', 'out')
  WINDOW w AS (PARTITION BY emp_id ORDER BY ts, status = 'out', device_id, name NULLS FIRST)
)
SELECT emp_id, device_id, status, ts, work_date FROM seq
WHERE NOT coalesce((status = 'in' AND next_status = 'out') OR (status = 'out' AND prev_status = 'in'), false)
"""

GLOBAL_NUMBERING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ts, emp_id, device_id, status NULLS FIRST, name NULLS FIRST) AS BIGINT) AS row_number,
       emp_id, device_id, status, ts
FROM ({VALID_SWIPES_SQL})
"""

# Compares every moment at which somebody comes in, and midnight, with all sessions.
PEAK_HEADCOUNT_SQL = f"""
WITH s AS MATERIALIZED ({SESSIONS_SQL}),
moments AS (
  SELECT DISTINCT work_date, in_ts AS instant FROM s
  UNION SELECT work_date, CAST(work_date AS TIMESTAMP) FROM s
  UNION SELECT CAST(in_ts AS DATE), in_ts FROM s),
counts AS (
  SELECT m.work_date, m.instant, (SELECT count(*) FROM s WHERE s.in_ts <= m.instant AND m.instant < s.out_ts) AS inside FROM moments m),
peaks AS (SELECT work_date, max(inside) AS peak, arg_min(instant, (-inside, instant)) AS peak_ts FROM counts GROUP BY work_date)
SELECT work_date, count(DISTINCT emp_id) AS visitors, any_value(peak) AS peak, any_value(peak_ts) AS peak_ts
FROM s JOIN peaks USING (work_date) GROUP BY work_date
"""

OVERTIME_DAYS_SQL = f"""
SELECT emp_id, name, work_date, inside_seconds, inside_seconds - 28800 AS overtime_seconds
FROM ({ATTENDANCE_REPORT_SQL}) WHERE inside_seconds > 28800
"""

READER_FAULT_DAYS_SQL = f"""
WITH v AS MATERIALIZED ({VALID_SWIPES_SQL}),
seen AS (SELECT device_id, min(work_date) AS first_day FROM v GROUP BY device_id),
daily AS (
  SELECT s.device_id, d.work_date, (SELECT count(*) FROM v WHERE v.device_id = s.device_id AND v.work_date = d.work_date) AS n
  FROM seen s JOIN (SELECT DISTINCT work_date FROM v) d ON d.work_date >= s.first_day),
usual AS (SELECT device_id, isodow(work_date) AS weekday, quantile_disc(n, 0.5) AS usual_n FROM daily GROUP BY ALL)
SELECT d.device_id, d.work_date, CAST(d.n AS BIGINT) AS n, CAST(u.usual_n AS BIGINT) AS usual_n,
       d.n / nullif(u.usual_n, 0) AS ratio, u.usual_n >= 10 AND d.n < 0.2 * u.usual_n AS suspect
FROM daily d JOIN usual u ON d.device_id = u.device_id AND isodow(d.work_date) = u.weekday
"""

SWIPE_LOG_SQL = f"""
SELECT epoch, concat(epoch, chr(9), emp_id, chr(9), device_id, chr(9), regexp_replace(status, '[\\x00-\\x1F\\x7F]', '', 'g'),
                     chr(9), regexp_replace(name, '[\\x00-\\x1F\\x7F]', '', 'g')) AS line
FROM (SELECT CAST(epoch(ts) AS BIGINT) AS epoch, * FROM ({VALID_SWIPES_SQL}))
"""

# Sessions cut at every shift boundary between entry and exit.
SHIFT_TIME_SQL = f"""
WITH cuts AS (
  SELECT emp_id, work_date, in_ts, out_ts, shift, begin, begin + INTERVAL 8 HOUR AS finish
  FROM (SELECT *, unnest(generate_series(date_trunc('day', in_ts) - INTERVAL 2 HOUR, out_ts, INTERVAL 8 HOUR)) AS begin
        FROM ({SESSIONS_SQL})),
       (VALUES (6, 'early'), (14, 'late'), (22, 'night')) AS s(start, shift)
  WHERE hour(begin) = start)
SELECT emp_id, work_date, shift,
       CAST(sum(date_diff('second', greatest(in_ts, begin), least(out_ts, finish))) AS BIGINT) AS seconds
FROM cuts WHERE least(out_ts, finish) > greatest(in_ts, begin) GROUP BY emp_id, work_date, shift
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT device_id, status, CAST(hour(ts) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT emp_id) AS BIGINT) AS people
FROM ({VALID_SWIPES_SQL}) GROUP BY device_id, status, hour(ts)
"""
