"""Reports for people who plan police work, over a folder of raw tables.

Incidents are re-issued in later exports, corrected in later messages and
repeated in both, so these reports first settle on one version of each.
What remains after counting grows with the calendar, the map and the number
of districts and offence types, not with the data; where a report needs it
more than once, it is stored by a checkpoint in the shared folder.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions import field, split_fields, utc_day
from blotter.functions.timestamps import utc
from blotter.functions.values import percentage
from blotter.plans import tables
from blotter.plans.batch import decoded_messages, incident_message_decode, latest_arrival, merge_daily_counts, parsed_lines
from blotter.schemas import INCIDENT_COLUMNS
from blotter.session import shared_dir

X_FIELD, Y_FIELD = 15, 16


def _stored(frame: DataFrame) -> DataFrame:
    """The same rows by a reliable checkpoint, so that later steps don't parse the raw tables again."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def counted_once(parsed: DataFrame, *columns: Column | str, newest: bool = True) -> DataFrame:
    """Each ID among the kept export lines once, with ``columns`` of one of its lines.

    That is the line of the most recently modified file (of the earliest,
    unless ``newest``); of several, the greatest in byte order.
    """
    kept = parsed.where(F.col("reason").isNull())
    landed = F.unix_micros("file_modified")
    chosen = F.max_by(F.struct(*columns), F.struct(landed if newest else -landed, F.col("line"))).alias("chosen")
    return kept.groupBy("id").agg(chosen).select("id", "chosen.*")


# --- Year over year ------------------------------------------------------------


def _year_before(day: date) -> date:
    """The same date a year earlier; 28 February for 29 February."""
    return day.replace(year=day.year - 1, day=28 if (day.month, day.day) == (2, 29) else day.day)


def _periods(day: date) -> dict[str, tuple[date, date]]:
    """The periods that end with ``day``, by name: first and last day."""
    return {
        "7 days": (day - timedelta(days=6), day),
        "28 days": (day - timedelta(days=27), day),
        "year to date": (day.replace(month=1, day=1), day),
    }


def year_over_year_report(spark: SparkSession, tables_dir: str, report_day: date | None = None) -> DataFrame:
    """Incidents per district and offence type up to ``report_day``, against a year earlier.

    The last 7 days, the last 28 days and the year to date are each compared
    with the same period ending on the same date of the year before.  Each
    incident counts once, however often it was exported.  The default day is
    the latest one with an incident.
    """
    incidents = counted_once(parsed_lines(spark, tables_dir), "district", "primary_type", "occurred_at")
    kind = F.upper("primary_type").alias("primary_type")
    daily = _stored(incidents.groupBy("district", kind, utc_day(F.col("occurred_at")).alias("day")).agg(F.count("*").alias("incidents")))
    last = report_day or daily.agg(F.max("day")).first()[0] or date(1970, 1, 1)
    earlier = _periods(_year_before(last))

    def within(bounds: tuple[date, date]) -> Column:
        return F.when(F.col("day").between(*map(F.lit, bounds)), F.col("incidents")).otherwise(0)

    rows = [
        F.struct(F.lit(name).alias("period"), within(bounds).alias("now"), within(earlier[name]).alias("before"))
        for name, bounds in _periods(last).items()
    ]
    summed = (
        daily.select("district", "primary_type", F.inline(F.array(*rows)))
        .where("now > 0 or before > 0")
        .groupBy("district", "primary_type", "period")
        .agg(F.sum("now").alias("incidents"), F.sum("before").alias("year_earlier"))
    )
    change = percentage(F.col("incidents") - F.col("year_earlier"), F.col("year_earlier"))
    return summed.withColumn("pct_change", F.when(F.col("year_earlier") > 0, change))


# --- Hotspots ------------------------------------------------------------------


def incident_hotspots(spark: SparkSession, tables_dir: str, size: int = 1000, limit: float = 2.58) -> DataFrame:
    """Map cells where incidents cluster more than chance explains, by the Getis-Ord Gi* statistic.

    Cells are squares of ``size`` in the units of the exports' coordinates.
    A cell's ``score`` compares the incidents in it and its eight neighbours
    with what as many cells would hold on average, in standard deviations;
    cells from ``limit`` on are returned (2.58: 99 % confidence).  Only cells
    with incidents count, and incidents without valid coordinates don't.
    """
    incidents = counted_once(parsed_lines(spark, tables_dir), "line")
    placed = incidents.select(F.explode(F.array(split_fields(F.col("line")))).alias("fields"))
    x, y = (field(F.col("fields"), at) for at in (X_FIELD, Y_FIELD))
    valid = placed.where(x.rlike(r"^[0-9]{1,9}\z") & y.rlike(r"^[0-9]{1,9}\z"))
    cell = [F.floor(of.cast("bigint") / size).alias(name) for of, name in ((x, "cell_x"), (y, "cell_y"))]
    cells = _stored(valid.groupBy(*cell).agg(F.count("*").alias("incidents")))
    # Whole numbers add up to the same in any order, so scores don't depend on how the cells are stored.
    count = F.col("incidents").cast("decimal(18,0)")
    n, total, squares = cells.agg(F.count("*"), F.sum(count), F.sum(count * count)).first()
    if n < 2 or n * int(squares) == int(total) ** 2:
        return cells.withColumn("score", F.lit(0.0)).where(F.lit(False))
    mean, spread = int(total) / n, math.sqrt(n * int(squares) - int(total) ** 2) / n

    # Every cell tells itself and its neighbours of its incidents.
    steps = F.array(*(F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)))
    told = cells.select("*", F.inline(steps)).select(
        (F.col("cell_x") + F.col("dx")).alias("cell_x"),
        (F.col("cell_y") + F.col("dy")).alias("cell_y"),
        F.col("incidents").alias("told"),
        F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("incidents")).alias("own"),
    )
    around = told.groupBy("cell_x", "cell_y").agg(F.max("own").alias("incidents"), F.sum("told").alias("sum"), F.count("*").alias("w"))
    w = F.col("w").cast("double")
    divisor = F.lit(spread) * F.sqrt((n * w - w * w) / (n - 1))
    scored = around.where("incidents is not null").withColumn("score", F.try_divide(F.col("sum") - F.lit(mean) * w, divisor))
    return scored.where(F.col("score") >= limit).select("cell_x", "cell_y", "incidents", "score")


# --- Districts against the city --------------------------------------------------


def district_rate_outliers(spark: SparkSession, tables_dir: str, limit: float = 3.09) -> DataFrame:
    """Districts whose shares of arrests, domestic cases, index offences or narcotics stand out in a window.

    ``score`` is how many standard deviations a district's share lies from
    the whole city's in the same window, given the district's number of
    incidents; those beyond ``limit`` on either side are returned.
    """
    measures = {"arrests": "arrests", "domestic": "domestics", "index": "index_offences", "narcotics": "narcotics"}
    # A window has one row per district.
    city = Window.partitionBy("window_start", "window_end")
    counted = merge_daily_counts(spark, tables_dir).withColumn("city_total", F.sum("total").over(city))
    rows = [
        F.struct(F.lit(name).alias("measure"), F.col(column).alias("part"), F.sum(column).over(city).alias("city_part"))
        for name, column in measures.items()
    ]
    judged = counted.withColumn("rows", F.array(*rows)).select("window_start", "window_end", "district", "total", "city_total", F.inline("rows"))
    share, expected = F.col("part") / F.col("total"), F.col("city_part") / F.col("city_total")
    score = F.try_divide(share - expected, F.sqrt(expected * (1 - expected) / F.col("total")))
    return judged.withColumn("score", score).where(F.abs("score") > limit).select(
        "window_start",
        "window_end",
        "district",
        "measure",
        "total",
        percentage(F.col("part"), F.col("total")).alias("pct"),
        percentage(F.col("city_part"), F.col("city_total")).alias("city_pct"),
        "score",
    )


# --- How soon incidents lead to an arrest ----------------------------------------


def arrest_clearance_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offence type, the share of incidents with an arrest within so many days (the Kaplan-Meier estimate).

    An incident lasts from its first message to its first one with an
    arrest, in whole days.  One without stays ``at_risk`` up to the latest
    arrival in the topic, so that fresh incidents count only for the days
    that have passed.
    """
    decoded = incident_message_decode(spark, tables_dir).where("id is not null")
    first = F.struct("broker_ts", "kafka_partition", "kafka_offset")
    incidents = decoded.groupBy("id").agg(
        F.min("broker_ts").alias("start"),
        F.upper(F.min_by("primary_type", first)).alias("primary_type"),
        F.min(F.when(F.col("arrest"), F.col("broker_ts"))).alias("cleared_at"),
    )
    end = F.coalesce("cleared_at", latest_arrival(spark, tables_dir))
    day = F.floor((F.unix_micros(end) - F.unix_micros("start")) / (86_400 * 1_000_000)).cast("int")
    days = incidents.groupBy("primary_type", day.alias("day")).agg(F.count("*").alias("ended"), F.count("cleared_at").alias("arrests"))
    # A type has one row per day.
    by_day = Window.partitionBy("primary_type").orderBy("day")
    lasting = days.withColumn("at_risk", F.sum("ended").over(by_day.rowsBetween(0, Window.unboundedFollowing))).where("arrests > 0")
    still_open = F.product(1 - F.col("arrests") / F.col("at_risk")).over(by_day)
    return lasting.select("primary_type", "day", "at_risk", "arrests", (1 - still_open).alias("cleared"))


# --- Incidents still to be reported ----------------------------------------------

LAST_DELAY = 12


def late_report_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of the last twelve months per district, and how many to expect once late reports are in.

    Older months tell by which factor their number grew from each month
    after the event to the next (the chain-ladder method).  ``expected`` is
    null where no month is old enough to tell.
    """
    parsed = parsed_lines(spark, tables_dir)
    incidents = counted_once(parsed, "district", "occurred_at", "file_modified", newest=False)

    def months(ts: Column) -> Column:
        return F.year(ts) * 12 + F.month(ts)

    month = F.trunc(utc_day(F.col("occurred_at")), "month")
    delay = months(F.col("file_modified")) - months(F.col("occurred_at"))
    counts = _stored(
        incidents.groupBy(month.alias("month"), "district", delay.alias("delay")).agg(F.count("*").alias("n")).where(F.col("delay").between(0, LAST_DELAY))
    )
    lines = spark.read.schema(tables.SCHEMAS["incident_lines"]).parquet(tables.table_path(tables_dir, "incident_lines"))
    now = lines.agg(months(F.max("file_modified"))).first()[0]
    aged = counts.withColumn("age", F.lit(now) - months(F.col("month")))
    known = aged.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(LAST_DELAY - 1)))).where("age > k")
    sums = known.groupBy("k").agg(F.sum(F.when(F.col("delay") <= F.col("k") + 1, F.col("n"))), F.sum(F.when(F.col("delay") <= F.col("k"), F.col("n"))))
    growth = {k: after / before for k, after, before in sums.collect() if before}
    factor = F.lit(None).cast("double")
    for age in range(LAST_DELAY):
        if all(k in growth for k in range(age, LAST_DELAY)):
            product = 1.0
            for k in range(age, LAST_DELAY):
                product *= growth[k]
            factor = F.when(F.col("age") == age, F.lit(product)).otherwise(factor)
    recent = aged.where(F.col("age").between(0, LAST_DELAY - 1)).groupBy("month", "district", "age").agg(F.sum("n").alias("reported"))
    return recent.select("month", "district", "reported", (F.col("reported") * factor).alias("expected"))


# --- Staffing --------------------------------------------------------------------

HOURS_OF_WEEK = 168


def weekly_demand_forecast(spark: SparkSession, tables_dir: str, start: datetime | None = None, prior: float = 30.0) -> DataFrame:
    """Incidents to expect per district and hour in the week from ``start`` on.

    A district's average over the 364 days before is spread over the week as
    the whole city's incidents were.  Single districts have too few incidents
    an hour to show a pattern of their own.  ``prior`` incidents are spread
    evenly over each hour of the week, so that chance makes no pattern.
    ``start`` is a UTC midnight, by default six days before the latest day
    with an incident.
    """
    incidents = counted_once(parsed_lines(spark, tables_dir), "district", "occurred_at")
    hour = F.floor(F.unix_seconds("occurred_at") / 3600).alias("hour")
    hourly = _stored(incidents.groupBy("district", hour).agg(F.count("*").alias("n")))
    latest = hourly.agg(F.max("hour")).first()[0] or 0
    first = hourly.select(F.floor(F.unix_seconds(utc(start)) / 3600)).first() if start else None
    first = first[0] if first else (latest // 24 - 6) * 24
    past = hourly.where(F.col("hour").between(first - 52 * HOURS_OF_WEEK, first - 1))
    slot = F.pmod(F.col("hour") - first, F.lit(HOURS_OF_WEEK))
    week = dict(past.groupBy(slot).agg(F.sum("n")).collect())
    even = sum(week.values()) / HOURS_OF_WEEK
    shape = F.array(*(F.lit((week.get(at, 0) + prior) / (even + prior)) for at in range(HOURS_OF_WEEK)))
    average = past.groupBy("district").agg((F.sum("n") / (52 * HOURS_OF_WEEK)).alias("average"))
    return average.select("district", "average", F.posexplode(shape)).select(
        "district", F.timestamp_seconds((F.col("pos") + first) * 3600).alias("hour"), (F.col("average") * F.col("col")).alias("expected")
    )


# --- One table of incidents --------------------------------------------------------


def _clean(text: Column) -> Column:
    """Without white space around it; null if nothing is left."""
    return F.nullif(F.btrim(text, F.lit("\t\n\v\f\r ")), F.lit(""))


def _unquoted(text: Column) -> Column:
    """Without one pair of enclosing double quotes, doubled ones inside becoming one."""
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) > 1)
    return F.when(quoted, F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))).otherwise(text)


def _filled(text: Column, length: int) -> Column:
    """Digits with leading zeros up to ``length``."""
    return F.when(text.rlike(r"^[0-9]+\z") & (F.length(text) < length), F.lpad(text, length, "0")).otherwise(text)


def _cleaned(rows: DataFrame, read=lambda text: text) -> DataFrame:
    """The fifteen incident columns of a source with clean texts."""
    texts = {name: _clean(read(F.col(name))) for name, kind in rows.select(*INCIDENT_COLUMNS).dtypes if kind == "string"}
    texts["primary_type"] = F.upper(texts["primary_type"])
    texts["district"], texts["iucr"] = _filled(texts["district"], 3), _filled(texts["iucr"], 4)
    return rows.withColumns(texts)


def incident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every incident from both sources, cleaned; ``deleted`` marks that its ID was withdrawn."""
    parsed = parsed_lines(spark, tables_dir).where("reason is null")
    lines = _cleaned(parsed, _unquoted).select(
        F.lit("incident_lines").alias("source"),
        F.col("file_modified").alias("updated_at"),
        F.lit(False).alias("deleted"),
        F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("bigint").alias("kafka_offset"),
        "line",
        *INCIDENT_COLUMNS,
    )
    decoded = decoded_messages(spark, tables_dir)
    deleted = F.col("msg_value").isNull()
    messages = decoded.where(F.col("reason").isNull() | deleted).withColumn("id", F.when(deleted, F.col("msg_key").cast("string")).otherwise(F.col("id")))
    return lines.union(
        _cleaned(messages).select(
            F.lit("incident_messages"), "broker_ts", deleted, "kafka_partition", "kafka_offset", F.lit(None).cast("string"), *INCIDENT_COLUMNS
        )
    )


def incident_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every incident once, in its latest state from either source.

    Versions are dated by their file or arrival; at the same time, messages
    beat export lines.  Incidents that the topic deleted are left out unless
    a later version brings them back, and so are versions without an ID.
    """
    versions = incident_versions(spark, tables_dir).where("id is not null")
    order = F.struct("updated_at", "source", "kafka_partition", "kafka_offset", "line")
    columns = ["source", "updated_at", *(name for name in INCIDENT_COLUMNS if name != "id")]
    latest = versions.groupBy("id").agg(F.max_by(F.struct("deleted", *columns), order).alias("latest"))
    return latest.where("not latest.deleted").select("id", *(f"latest.{name}" for name in columns))
