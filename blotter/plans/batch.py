"""Batch queries over a folder of raw tables.

Every query takes the session and the tables folder and returns a lazy
DataFrame; nothing is collected.  Queries pin the session time zone to UTC
first, since all times in the data are UTC.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import day_start, hour_of_day, in_dst_gap, utc_day, utc_wall_time
from blotter.functions.values import contains_text
from blotter.operators import counters, enrich, panes, windows
from blotter.plans import reports, tables
from blotter.schemas import CSV_INCIDENT_COLUMNS, MESSAGE_INCIDENT_COLUMNS
from blotter.session import use_utc
from blotter.sources import incident_csv, incident_messages, offense_codes

SCHOOL_TEXT = "SCHOOL"
PRIVATE_TEXT = "PRIVATE"
PRIVATE = "PRIVATE"
PUBLIC = "PUBLIC"

DEFAULT_SOURCE_ZONE = "America/Chicago"
FUTURE_BOUND = timedelta(days=1)


# --- CSV export lines --------------------------------------------------------


def parsed_lines(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Every export line with its parse outcome (``reason`` null when kept)."""
    use_utc(spark)
    return incident_csv.parse_incident_lines(tables.incident_lines(spark, tables_dir), zone)


def incident_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incidents of the kept export lines, repeats included."""
    return incident_csv.kept_incidents(parsed_lines(spark, tables_dir))


def csv_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected export line with the reason it failed."""
    return incident_csv.rejected_lines(parsed_lines(spark, tables_dir))


def file_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: its lines, and how many were kept or rejected per reason."""
    parsed = parsed_lines(spark, tables_dir)
    reason = F.col("reason")
    return parsed.groupBy("source_file").agg(
        F.max("file_modified").alias("file_modified"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("kept"),
        F.count_if(reason == incident_csv.REASON_TOO_FEW_FIELDS).alias("too_few_fields"),
        F.count_if(reason == incident_csv.REASON_BAD_DATE).alias("bad_date"),
    )


# --- Hour-of-day and school reports --------------------------------------------


def count_hours(incidents: DataFrame) -> DataFrame:
    """Incidents per UTC hour of day; hours without incidents have no row."""
    return incidents.groupBy(hour_of_day(F.col("occurred_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("total")
    )


def rank_hours(hourly: DataFrame, k: int | None = None) -> DataFrame:
    """Hours by total, busiest first (ties by hour), with their ``rank``.

    The input has at most 24 rows, so ranking them in one task is bounded.
    """
    order = Window.orderBy(F.col("total").desc(), F.col("hour").asc())
    ranked = hourly.select("hour", "total", F.row_number().over(order).alias("rank"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked


def school_type(location: Column) -> Column:
    """``PRIVATE`` when the location mentions PRIVATE (case-sensitive), else ``PUBLIC``."""
    return F.when(contains_text(location, PRIVATE_TEXT), F.lit(PRIVATE)).otherwise(F.lit(PUBLIC))


def is_school(location: Column) -> Column:
    """The location mentions SCHOOL, upper-case ASCII, case-sensitive."""
    return contains_text(location, SCHOOL_TEXT)


def count_school_types(incidents: DataFrame) -> DataFrame:
    """School incidents (location mentions SCHOOL) per school type."""
    schools = incidents.where(is_school(F.col("location_description")))
    return schools.groupBy(school_type(F.col("location_description")).alias("school_type")).agg(
        F.count(F.lit(1)).alias("total")
    )


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept CSV incidents per UTC hour of day."""
    return count_hours(incident_csv_ingest(spark, tables_dir))


# The hourly report as one SQL statement over the parsed incidents, which are
# bound to the statement as a DataFrame parameter.
HOURLY_REPORT_STATEMENT = """
SELECT hour(occurred_at) AS hour, count(*) AS total
FROM {incidents}
GROUP BY hour(occurred_at)
"""


def hourly_counts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept CSV incidents per UTC hour of day, written as a SQL statement.

    The same counts as :func:`hourly_counts`, for users who keep their
    reports in SQL: the parsed incidents are passed to ``spark.sql`` as a
    named DataFrame argument, so the statement runs through the same
    optimizer and the same plan.
    """
    incidents = incident_csv_ingest(spark, tables_dir)
    return spark.sql(HOURLY_REPORT_STATEMENT, incidents=incidents)


def top_hours(spark: SparkSession, tables_dir: str, k: int = 24) -> DataFrame:
    """The ``k`` busiest hours of day, with their rank."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    return rank_hours(hourly_counts(spark, tables_dir), k)


def school_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept CSV incidents at a location that mentions a school."""
    kept = incident_csv_ingest(spark, tables_dir)
    return kept.where(is_school(F.col("location_description"))).select(
        "source_file", "id", "occurred_at", "location_description"
    )


def school_type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school incident labelled as a private or a public school."""
    return school_incidents(spark, tables_dir).select(
        "id", "location_description", school_type(F.col("location_description")).alias("school_type")
    )


def school_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """School incidents per school type."""
    return count_school_types(incident_csv_ingest(spark, tables_dir))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly report's lines, with the hour and total they show."""
    ranked = rank_hours(hourly_counts(spark, tables_dir), 24)
    return ranked.select("hour", "total", reports.hourly_line(F.col("hour"), F.col("total")).alias("line"))


def school_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The school report's lines, with the type and total they show."""
    counts = school_counts(spark, tables_dir)
    return counts.select(
        "school_type", "total", reports.school_line(F.col("school_type"), F.col("total")).alias("line")
    )


def both_report_counts(kept: DataFrame) -> DataFrame:
    """Hour-of-day and school-type counts from one scan and one shuffle.

    A grouping-sets aggregate counts by hour and by school type in the same
    pass; ``report`` tells the two sets apart.
    """
    location = F.col("location_description")
    keyed = kept.select(
        hour_of_day(F.col("occurred_at")).alias("hour"),
        F.when(is_school(location), school_type(location)).alias("school_type"),
    )
    grouped = keyed.groupingSets([["hour"], ["school_type"]], "hour", "school_type").agg(
        F.count(F.lit(1)).alias("total"), F.grouping_id().alias("_set")
    )
    by_hour = F.col("_set") == 1
    kept_sets = grouped.where(by_hour | F.col("school_type").isNotNull())
    return kept_sets.select(
        F.when(by_hour, F.lit("hours")).otherwise(F.lit("schools")).alias("report"),
        "hour",
        "school_type",
        "total",
    )


def batch_crime_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both batch reports as (report, line) rows, from one reading of the exports."""
    counts = both_report_counts(incident_csv_ingest(spark, tables_dir))
    line = F.when(
        F.col("report") == "hours", reports.hourly_line(F.col("hour"), F.col("total"))
    ).otherwise(reports.school_line(F.col("school_type"), F.col("total")))
    return counts.select("report", line.alias("line"))


def hourly_counts_source_zone(
    spark: SparkSession, tables_dir: str, source_zone: str = DEFAULT_SOURCE_ZONE
) -> DataFrame:
    """Hour-of-day counts (UTC) when the written times are local to ``source_zone``.

    Wall times skipped by a daylight-saving jump reject their line; wall
    times that occur twice take the earlier instant.
    """
    kept = incident_csv.kept_incidents(parsed_lines(spark, tables_dir, source_zone))
    return count_hours(kept)


def dst_gap_dates(
    spark: SparkSession, tables_dir: str, source_zone: str = DEFAULT_SOURCE_ZONE
) -> DataFrame:
    """Kept CSV incidents whose written wall time does not exist in ``source_zone``."""
    kept = incident_csv_ingest(spark, tables_dir)
    return kept.where(in_dst_gap(F.col("occurred_at"), source_zone)).select(
        "source_file", "id", utc_wall_time(F.col("occurred_at")).alias("local_time")
    )


# --- Topic messages ------------------------------------------------------------


def decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message with its decode outcome (``reason`` null when decoded)."""
    use_utc(spark)
    return incident_messages.decode_messages(tables.incident_messages(spark, tables_dir))


def incident_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incidents of the messages that decode, one per message."""
    return incident_messages.decoded_incidents(decoded_messages(spark, tables_dir))


def message_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message that fails to decode, with the first reason that applies."""
    return incident_messages.rejected_messages(decoded_messages(spark, tables_dir))


def hourly_counts_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages per UTC hour of day."""
    return count_hours(incident_message_decode(spark, tables_dir))


def school_counts_from_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded school incidents per school type."""
    return count_school_types(incident_message_decode(spark, tables_dir))


def arrival_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row, one column: the latest arrival time of any message.

    A ``max`` over one column is aggregated where the column is read, so
    the scan is not spread over the cores first as parsing scans are.
    """
    raw = spark.read.schema(tables.SCHEMAS["incident_messages"]).parquet(
        tables.table_path(tables_dir, "incident_messages")
    )
    return raw.agg(F.max("broker_ts").alias("clock"))


def latest_arrival(spark: SparkSession, tables_dir: str) -> Column:
    """The latest arrival time of any message, computed once, as a literal.

    One scan of one column yields one value; as a literal it can be used in
    several conditions and pushed into scans as a filter.
    """
    micros = arrival_clock(spark, tables_dir).select(F.unix_micros("clock")).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def future_dated_messages(
    spark: SparkSession, tables_dir: str, bound: timedelta = FUTURE_BOUND
) -> DataFrame:
    """Decoded incidents dated more than ``bound`` after their arrival."""
    decoded = incident_message_decode(spark, tables_dir)
    ahead_us = F.unix_micros(F.col("occurred_at")) - F.unix_micros(F.col("broker_ts"))
    return decoded.where(ahead_us > F.lit(windows.micros(bound))).select(
        "kafka_partition",
        "kafka_offset",
        "id",
        "occurred_at",
        "broker_ts",
        F.floor(ahead_us / F.lit(1_000_000)).cast("bigint").alias("ahead_seconds"),
    )


# Arrival-delay bands, upper bounds exclusive, in the order a report lists them.
DELAY_BANDS = [
    ("within_hour", timedelta(hours=1)),
    ("within_day", timedelta(days=1)),
    ("within_week", timedelta(days=7)),
    ("within_year", timedelta(days=365)),
]


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages per district and band of arrival delay.

    The delay is arrival time minus event time.  Bands: ``before_event``
    (arrived before the event time, from clock skew or mistyped dates),
    ``within_hour``, ``within_day``, ``within_week``, ``within_year`` and
    ``later``; each upper bound is exclusive.  Sizing the allowed lateness
    starts from this profile.
    """
    decoded = incident_message_decode(spark, tables_dir)
    delay = F.unix_micros(F.col("broker_ts")) - F.unix_micros(F.col("occurred_at"))
    band = F.when(delay < 0, F.lit("before_event"))
    for name, bound in DELAY_BANDS:
        band = band.when(delay < F.lit(windows.micros(bound)), F.lit(name))
    band = band.otherwise(F.lit("later"))
    return decoded.groupBy("district", band.alias("delay_band")).agg(F.count(F.lit(1)).alias("incidents"))


def topic_backfill(spark: SparkSession, tables_dir: str, topic: str = "crimes") -> DataFrame:
    """A topic message for every kept export line, so that jobs on the topic can run over exported history."""
    return incident_messages.encode_messages(incident_csv_ingest(spark, tables_dir), topic).select("topic", "msg_key", "msg_value")


# --- Code lookup and enrichment ------------------------------------------------


def load_codes(spark: SparkSession, tables_dir: str, materialize: bool = False) -> offense_codes.OffenseCodes:
    """The validated offense-code map; raises when the lookup is unusable."""
    use_utc(spark)
    return offense_codes.load_offense_codes(tables.offense_code_lines(spark, tables_dir), materialize)


def offense_code_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offense-code map, after validation."""
    return load_codes(spark, tables_dir).table


def enriched_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded incidents with their index code (all decoded columns kept)."""
    codes = load_codes(spark, tables_dir)
    return enrich.attach_index_code(incident_message_decode(spark, tables_dir), codes)


def enrich_index_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded incidents narrowed to what district statistics need, with index code."""
    return enriched_messages(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", *enrich.STATS_COLUMNS
    )


def unmatched_offense_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded incidents per offense code that has no lookup entry."""
    codes = load_codes(spark, tables_dir)
    missing = enrich.unmatched_codes(incident_message_decode(spark, tables_dir), codes)
    return missing.groupBy("iucr").agg(F.count(F.lit(1)).alias("incidents"))


# --- District statistics -------------------------------------------------------


def district_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five counters per district (raw string)."""
    return counters.count_by(enrich_index_code(spark, tables_dir), "district")


def district_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, the total and the four rounded percentages."""
    return counters.rates(district_counts(spark, tables_dir), "district")


def daily_district_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five counters per UTC day and district."""
    return windows.daily_counters(enrich_index_code(spark, tables_dir))


def merge_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counters rolled up into 7-day windows sliding daily."""
    return windows.roll_up_windows(daily_district_counts(spark, tables_dir))


def sliding_window_assignment(
    spark: SparkSession,
    tables_dir: str,
    size: timedelta = windows.WINDOW_SIZE,
    slide: timedelta = windows.WINDOW_SLIDE,
) -> DataFrame:
    """Each decoded incident once per sliding window that contains it."""
    enriched = enrich_index_code(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "district", "occurred_at"
    )
    return windows.assign_windows(enriched, "occurred_at", size, slide)


def batch_district_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics over the whole topic, every message on time."""
    counted = merge_daily_counts(spark, tables_dir)
    return counters.rates(counted, "window_start", "window_end", "district")


def district_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district and window, how each rate moved since the window a day earlier.

    Each row of the window statistics is compared with the same district's
    row before it; ``previous_total`` and the four ``change_*`` columns are
    null unless that window started exactly one day earlier.
    Changes are taken in whole hundredths of a percent, so they are exact
    (66.67 - 33.33 gives 33.34).  A district has one row per window, so what
    is sorted grows with the calendar, not with the data.
    """
    stats = batch_district_report(spark, tables_dir)
    rates = ["pct_arrests", "pct_domestic", "pct_index", "pct_narcotics"]
    order = Window.partitionBy("district").orderBy("window_start")
    day_before = F.lag("window_start").over(order) == F.col("window_start") - F.expr("INTERVAL 1 DAY")
    joined = stats.select(
        "*",
        F.when(day_before, F.lag("total").over(order)).alias("previous_total"),
        *[F.when(day_before, F.lag(rate).over(order)).alias(f"_previous_{rate}") for rate in rates],
    )

    def hundredths(column: Column) -> Column:
        return F.round(column * 100).cast("bigint")

    return joined.select(
        "window_start",
        "window_end",
        "district",
        "total",
        "previous_total",
        *[
            ((hundredths(F.col(rate)) - hundredths(F.col(f"_previous_{rate}"))) / F.lit(100.0)).alias(
                "change_" + rate.removeprefix("pct_")
            )
            for rate in rates
        ],
    )


def format_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report lines of the batch window statistics."""
    stats = batch_district_report(spark, tables_dir)
    return stats.select("window_start", "district", reports.window_line().alias("line"))


def district_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics over the kept CSV incidents, as a batch."""
    codes = load_codes(spark, tables_dir)
    enriched = enrich.attach_index_code(incident_csv_ingest(spark, tables_dir), codes)
    counted = windows.window_counters(enriched)
    return counters.rates(counted, "window_start", "window_end", "district")


def late_dropped_assignments(
    spark: SparkSession, tables_dir: str, lateness: timedelta = windows.ALLOWED_LATENESS
) -> DataFrame:
    """Each (incident, window) pair the incident reached too late for."""
    enriched = enriched_messages(spark, tables_dir).select(
        "kafka_partition", "kafka_offset", "district", "occurred_at", "broker_ts"
    )
    # An incident's first window to end is that of its own day, so only those
    # that arrived after that day and the lateness can be late for any.
    day_end = day_start(F.date_add(utc_day(F.col("occurred_at")), 1))
    enriched = enriched.where(~windows.counted_in_window(F.col("broker_ts"), day_end, lateness))
    assigned = windows.assign_windows(enriched)
    late = ~windows.counted_in_window(F.col("broker_ts"), F.col("window_end"), lateness)
    return assigned.where(late).select(
        "kafka_partition",
        "kafka_offset",
        "district",
        "occurred_at",
        "broker_ts",
        "window_start",
        "window_end",
    )


def as_of_district_stats(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime | None = None,
    lateness: timedelta = windows.ALLOWED_LATENESS,
) -> DataFrame:
    """Window statistics as a replay with the clock fixed at ``as_of`` reports them.

    Messages that arrived by ``as_of`` count as arriving at ``as_of``; a
    window is reported when it has closed by then and did not end more than
    ``lateness`` before.  ``as_of`` defaults to the latest arrival; without a
    time zone it is read as UTC.
    """
    if as_of is not None and as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    enriched = enriched_messages(spark, tables_dir)
    clock = F.lit(as_of).cast("timestamp") if as_of is not None else latest_arrival(spark, tables_dir)
    arrived = enriched.where(F.col("broker_ts") <= clock)
    counted = windows.roll_up_windows(windows.daily_counters(arrived))
    reportable = (F.col("window_end") <= clock) & windows.counted_in_window(
        clock, F.col("window_end"), lateness
    )
    return counters.rates(counted.where(reportable), "window_start", "window_end", "district")


def closed_window_panes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pane the windows have emitted by the latest arrival."""
    enriched = enriched_messages(spark, tables_dir)
    fired = panes.closed_window_panes(enriched, latest_arrival(spark, tables_dir))
    return counters.rates(
        fired, "window_start", "window_end", "district", "pane_index", "pane_time", "timing"
    )


def window_report_pane_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report line per emitted pane, with the folder it is filed under."""
    fired = closed_window_panes(spark, tables_dir)
    return fired.select(
        "window_start",
        "district",
        "pane_index",
        reports.window_folder(F.col("window_start")).alias("folder"),
        reports.window_line().alias("line"),
    )


def final_stream_stats(
    spark: SparkSession, tables_dir: str, lateness: timedelta = windows.ALLOWED_LATENESS
) -> DataFrame:
    """What the streaming district job reports in the end, computed as a batch.

    Per window and district: incidents that arrived within the lateness,
    for windows closed by the latest arrival.
    """
    enriched = enriched_messages(spark, tables_dir)
    counted = windows.window_counters_with_lateness(enriched, "broker_ts", lateness=lateness)
    closed = counted.where(F.col("window_end") <= latest_arrival(spark, tables_dir))
    return counters.rates(closed, "window_start", "window_end", "district")


# --- Incident versions -------------------------------------------------------------


def latest_incident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every incident ID among the kept export lines.

    Export files re-issue incidents (a later month's file may carry the same
    ID with its arrest flag changed) and lines repeat within a file, so
    analytics that count each incident once take the version from the most
    recently modified file; equal file times resolve to the greatest line
    text, which makes the choice deterministic.  ``versions`` counts the
    kept lines of that ID.  Lines without an ID are not incidents to merge
    and are left out.
    """
    parsed = parsed_lines(spark, tables_dir)
    kept = parsed.where(F.col("reason").isNull() & (F.col("id") != ""))
    latest = kept.groupBy("id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.max_by(
            F.struct(*[c for c in CSV_INCIDENT_COLUMNS if c != "id"], "file_modified"),
            F.struct("file_modified", "line"),
        ).alias("_newest"),
    )
    return latest.select(
        *[F.col(c) if c == "id" else F.col(f"_newest.{c}") for c in CSV_INCIDENT_COLUMNS],
        F.col("_newest.file_modified").alias("file_modified"),
        "versions",
    )


def latest_message_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest decoded message of every incident ID.

    Producers retry and correct incidents by sending them again, so
    analytics that count each incident once take its latest message in
    arrival order (ties by partition and offset).  ``messages`` counts the
    decoded messages of that ID.  Messages without an ID are left out.
    """
    decoded = incident_message_decode(spark, tables_dir).where(F.col("id").isNotNull())
    others = [c for c in MESSAGE_INCIDENT_COLUMNS if c != "id"]
    newest = decoded.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max_by(F.struct(*others), F.struct("broker_ts", "kafka_partition", "kafka_offset")).alias("_newest"),
    )
    return newest.select(
        *[F.col(c) if c == "id" else F.col(f"_newest.{c}") for c in MESSAGE_INCIDENT_COLUMNS], "messages"
    )


def incident_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident IDs whose arrest or domestic flag differs between their messages.

    Corrections arrive as new messages for the same ID, days to months
    later.  One row per such ID: how many messages it has, and the flags
    and arrival times of its first and last message in arrival order
    (ties by partition and offset).  Messages without an ID are left out.
    """
    decoded = incident_message_decode(spark, tables_dir).where(F.col("id").isNotNull())
    order = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    version = F.struct("broker_ts", "arrest", "domestic")
    per_id = decoded.groupBy("id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min_by(version, order).alias("_first"),
        F.max_by(version, order).alias("_last"),
        (F.max("arrest") != F.min("arrest")).alias("_arrest_changed"),
        (F.max("domestic") != F.min("domestic")).alias("_domestic_changed"),
    )
    return per_id.where(F.col("_arrest_changed") | F.col("_domestic_changed")).select(
        "id",
        "messages",
        F.col("_first.broker_ts").alias("first_broker_ts"),
        F.col("_last.broker_ts").alias("last_broker_ts"),
        F.col("_first.arrest").alias("first_arrest"),
        F.col("_last.arrest").alias("last_arrest"),
        F.col("_first.domestic").alias("first_domestic"),
        F.col("_last.domestic").alias("last_domestic"),
    )


# --- Data quality --------------------------------------------------------------


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per source and outcome: each reject reason, and ``kept``."""
    lines = parsed_lines(spark, tables_dir)
    messages = decoded_messages(spark, tables_dir)

    def outcomes(parsed: DataFrame, source: str) -> DataFrame:
        return parsed.groupBy(F.coalesce(F.col("reason"), F.lit("kept")).alias("reason")).agg(
            F.count(F.lit(1)).alias("row_count")
        ).select(F.lit(source).alias("source"), "reason", "row_count")

    return outcomes(lines, "incident_lines").unionByName(outcomes(messages, "incident_messages"))

