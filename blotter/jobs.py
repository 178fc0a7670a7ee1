"""Submittable jobs: ``spark-submit --py-files blotter.zip blotter/jobs.py <job> [options]``.

Locally, ``python -m blotter.jobs <job> [options]`` runs the same jobs.

Jobs
----
``batch-reports``
    Export files to the hourly report (one text file, busiest hour first),
    the school report (one text file) and a quarantine of rejected lines,
    from one reading of the exports.
``batch-district-report``
    Window statistics over a whole topic dump as one batch, written as
    report lines, one folder per window start date.
``ingest-messages`` / ``ingest-csv``
    Continuous, exactly-once ingest of the topic or of export files landing
    in a folder, into a typed table with a quarantine.
``recover-messages`` / ``recover-csv``
    Try the quarantine of an ingest under ``--out`` again, for rows that
    fail only on the form of their date or on extra JSON keys.  Running it
    again tries only what was rejected since.
``merge-messages`` / ``merge-csv``
    Merge the small files that an ingest under ``--out`` has left since the
    last merge, while other jobs read the table.
``backfill-topic``
    Export files to messages of the topic: into Kafka with
    ``--kafka-servers``, else into a dump that the jobs on the topic read.
``stream-district-report``
    The topic (Kafka, or stored dumps landing in a folder) to per-district
    window statistics, published as windows close and on late data.
``stream-district-report-from-files``
    The same report fed by export files landing in a folder.
``stream-hourly-counts`` / ``stream-school-counts``
    Running counts kept current from the topic.

Outputs and checkpoints go under ``--out``, which must be a folder every
executor can reach.  Batch jobs refuse to write over existing outputs.  Streaming jobs run until stopped, or with ``--once``
until everything available has been processed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.functions import hour_of_day
from blotter.operators import counters, enrich, windows
from blotter.plans import reports
from blotter.plans.batch import PRIVATE, PUBLIC, is_school, rank_hours, school_type
from blotter.plans.tables import spread_for_parsing
from blotter.session import use_utc
from blotter.sources import incident_csv, incident_messages, offense_codes
from blotter.streaming import ingest, running_counts, sources
from blotter.streaming.queries import RunFolders, counts_from_ingested, ingested_stream, merge_ingested, recover_rejected, report_from_ingested, start_report


def _session(name: str) -> SparkSession:
    spark = SparkSession.builder.appName(name).getOrCreate()
    return use_utc(spark)


def _lines(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "table":
        return spread_for_parsing(incident_csv.line_table(spark, path))
    return spread_for_parsing(incident_csv.text_lines(spark, path))


def _codes(spark: SparkSession, path: str, fmt: str, materialize: bool = False) -> offense_codes.OffenseCodes:
    lines = offense_codes.lookup_line_table(spark, path) if fmt == "table" else offense_codes.lookup_text_lines(spark, path)
    return offense_codes.load_offense_codes(lines, materialize)


def _trigger(args: argparse.Namespace) -> dict:
    if args.once:
        return ingest.AVAILABLE_NOW
    return {"processingTime": f"{args.trigger_seconds} seconds"}


def batch_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hourly and school reports plus the quarantine, from one reading of the exports.

    The single pass over the exports writes the quarantine; the 24 hourly
    counts and two school counts are gathered along the way as observed
    metrics of that same pass, so nothing is cached or shuffled and the
    reports are built from 26 numbers.
    """
    parsed = incident_csv.parse_incident_lines(_lines(spark, args.lines, args.lines_format), args.source_zone)
    kept = F.col("reason").isNull()
    hour = hour_of_day(F.col("occurred_at"))
    location = F.col("location_description")
    school = kept & is_school(location)
    metrics = [F.count_if(kept & (hour == h)).alias(f"hour_{h}") for h in range(24)]
    metrics += [
        F.count_if(school & (school_type(location) == label)).alias(label) for label in (PRIVATE, PUBLIC)
    ]
    counts = Observation("report counts")
    observed = parsed.observe(counts, *metrics)
    observed.where(~kept).select("source_file", "line", "reason").write.parquet(f"{args.out}/quarantine")
    totals = counts.get
    hours = spark.createDataFrame(
        [(h, totals[f"hour_{h}"]) for h in range(24) if totals[f"hour_{h}"]], "hour int, total bigint"
    )
    ranked = rank_hours(hours).select("rank", reports.hourly_line(F.col("hour"), F.col("total")).alias("line"))
    reports.write_single_text_file(ranked, f"{args.out}/hourly_report", "rank")
    schools = spark.createDataFrame(
        [(label, totals[label]) for label in (PRIVATE, PUBLIC) if totals[label]], "school_type string, total bigint"
    )
    lines = schools.select("school_type", reports.school_line(F.col("school_type"), F.col("total")).alias("line"))
    reports.write_single_text_file(lines, f"{args.out}/school_report", "school_type")


def batch_district_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Window statistics over a whole topic dump, every message on time.

    Messages are decoded once into a typed table with the quarantine beside
    it (partitioned by outcome); the statistics then read only the columns
    they need from that table.
    """
    codes = _codes(spark, args.lookup, args.lookup_format)
    decoded_table = f"{args.out}/ingested"
    messages = spread_for_parsing(incident_messages.message_table(spark, args.messages))
    ingest.ingested_messages(messages).write.partitionBy("outcome").parquet(decoded_table)
    decoded = ingest.typed_messages(spark.read.parquet(decoded_table))
    enriched = enrich.attach_index_code(decoded, codes)
    stats = counters.rates(windows.window_counters(enriched), "window_start", "window_end", "district")
    lines = stats.select(
        reports.window_line().alias("line"),
        reports.window_folder(F.col("window_start")).alias("window_start_date"),
    )
    lines.repartition("window_start_date").write.partitionBy("window_start_date").text(f"{args.out}/report")


def _topic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka_servers:
        return sources.kafka_topic_stream(
            spark, args.kafka_servers, args.topic, args.max_per_trigger, args.kafka_min_partitions
        )
    return sources.stored_topic_stream(spark, args.topic_dumps, args.max_per_trigger)


def _await(queries) -> None:
    """Wait until all streams have ended; if one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def ingest_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Decode the topic into the typed table and quarantine under ``--out``."""
    run = RunFolders(args.out)
    query = ingest.start_message_ingest(
        _topic(spark, args), run.ingest_table, run.checkpoint("ingest"), _trigger(args), spread=args.spread
    )
    _await([query])


def ingest_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse export files landing in ``--landing`` into the typed table and quarantine."""
    run = RunFolders(args.out)
    lines = sources.landed_csv_stream(spark, args.landing, args.max_per_trigger)
    query = ingest.start_csv_ingest(lines, run.ingest_table, run.checkpoint("ingest"), _trigger(args), spread=args.spread)
    _await([query])


def recover_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Win back messages that an ingest under ``--out`` rejected."""
    recover_rejected(spark, RunFolders(args.out), "broker_ts")


def recover_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Win back export lines that an ingest under ``--out`` rejected."""
    recover_rejected(spark, RunFolders(args.out), "file_modified")


def merge_messages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a topic ingest under ``--out``."""
    merge_ingested(spark, RunFolders(args.out), "broker_ts")


def merge_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of an export ingest under ``--out``."""
    merge_ingested(spark, RunFolders(args.out), "file_modified")


def backfill_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a message for every kept export line, and the rejected lines to a quarantine.

    Lines are parsed once, into a table partitioned by outcome; messages are
    made from its kept rows.  In a dump, a message arrived when its file did.
    """
    parsed_table = f"{args.out}/parsed"
    ingest.ingested_lines(_lines(spark, args.lines, args.lines_format)).write.partitionBy("outcome").parquet(parsed_table)
    kept = spark.read.parquet(parsed_table).where(F.col("outcome") == ingest.KEPT)
    messages = incident_messages.encode_messages(kept, args.topic)
    if args.kafka_servers:
        records = messages.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        records.write.format("kafka").option("kafka.bootstrap.servers", args.kafka_servers).save()
        return
    row = F.monotonically_increasing_id()
    messages.select(
        "topic",
        F.shiftright(row, 33).cast("int").alias("kafka_partition"),
        row.bitwiseAND((1 << 33) - 1).alias("kafka_offset"),
        F.col("file_modified").alias("broker_ts"),
        F.col("msg_key").cast("binary"),
        F.col("msg_value").cast("binary"),
    ).write.parquet(f"{args.out}/messages")


def _ensure_ingest_table(run: RunFolders, records: DataFrame, start, spread: int | None) -> None:
    """Run the ingest over what is available, so the table exists before readers start."""
    query = start(records, run.ingest_table, run.checkpoint("ingest"), ingest.AVAILABLE_NOW, spread=spread)
    query.awaitTermination()


def _run_report(spark: SparkSession, args: argparse.Namespace, records: DataFrame, start, arrival: str, usable) -> None:
    run = RunFolders(args.out)
    codes = _codes(spark, args.lookup, args.lookup_format, materialize=True)
    _ensure_ingest_table(run, records, start, args.spread)
    if args.once:
        report_from_ingested(spark, run, codes, arrival, usable, max_files_per_trigger=args.max_per_trigger)
        return
    ingesting = start(records, run.ingest_table, run.checkpoint("ingest"), _trigger(args), spread=args.spread)
    reporting = start_report(spark, run, codes, arrival, usable, _trigger(args), args.max_per_trigger)
    _await([ingesting, reporting])


def stream_district_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Window statistics from the topic, published as windows close and on late data."""
    _run_report(
        spark, args, _topic(spark, args), ingest.start_message_ingest, "broker_ts", F.col("outcome") == ingest.DECODED
    )


def stream_district_report_from_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Window statistics from export files landing in a folder, by file time."""
    lines = sources.landed_csv_stream(spark, args.landing, args.max_per_trigger)
    _run_report(spark, args, lines, ingest.start_csv_ingest, "file_modified", F.col("outcome") == ingest.KEPT)


def _counts(spark: SparkSession, args: argparse.Namespace, keyed) -> None:
    run = RunFolders(args.out)
    records = _topic(spark, args)
    _ensure_ingest_table(run, records, ingest.start_message_ingest, args.spread)
    if args.once:
        counts_from_ingested(spark, run, keyed)
        return
    ingesting = ingest.start_message_ingest(
        records, run.ingest_table, run.checkpoint("ingest"), _trigger(args), spread=args.spread
    )
    decoded = ingested_stream(spark, run).where(F.col("outcome") == ingest.DECODED)
    key, keep = keyed()
    counting = running_counts.start_running_counts(
        running_counts.running_counts(decoded, key, keep), run.counts, run.checkpoint("counts"), _trigger(args)
    )
    _await([ingesting, counting])


def stream_hourly_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hour-of-day counts kept current from the topic."""
    _counts(spark, args, running_counts.hour_key)


def stream_school_counts(spark: SparkSession, args: argparse.Namespace) -> None:
    """School-type counts kept current from the topic."""
    _counts(spark, args, running_counts.school_key)


JOBS = {
    "batch-reports": batch_reports,
    "batch-district-report": batch_district_report,
    "ingest-messages": ingest_messages,
    "ingest-csv": ingest_csv,
    "recover-messages": recover_messages,
    "recover-csv": recover_csv,
    "merge-messages": merge_messages,
    "merge-csv": merge_csv,
    "backfill-topic": backfill_topic,
    "stream-district-report": stream_district_report,
    "stream-district-report-from-files": stream_district_report_from_files,
    "stream-hourly-counts": stream_hourly_counts,
    "stream-school-counts": stream_school_counts,
}


def parser() -> argparse.ArgumentParser:
    """Command-line options shared by all jobs."""
    p = argparse.ArgumentParser(prog="blotter.jobs", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--out", required=True, help="output folder (shared by all executors)")
    p.add_argument("--lines", help="export files (folder or glob), or a stored line table")
    p.add_argument("--lines-format", choices=["text", "table"], default="text")
    p.add_argument(
        "--source-zone",
        default="UTC",
        help="time zone the export times are written in; hours are reported in UTC",
    )
    p.add_argument("--messages", help="stored topic dump (parquet) for batch jobs")
    p.add_argument("--lookup", help="offense-code lookup file, or a stored table of its lines")
    p.add_argument("--lookup-format", choices=["text", "table"], default="text")
    p.add_argument("--landing", help="folder where export files land")
    p.add_argument("--kafka-servers", help="Kafka bootstrap servers; reads the topic with Spark's Kafka source")
    p.add_argument("--topic", default="crimes")
    p.add_argument("--kafka-min-partitions", type=int, default=None, help="split topic partitions over more tasks")
    p.add_argument("--topic-dumps", help="folder where stored topic dumps land, when not reading Kafka")
    p.add_argument("--max-per-trigger", type=int, default=None, help="files (or Kafka offsets) per micro-batch")
    p.add_argument("--trigger-seconds", type=int, default=60)
    p.add_argument(
        "--spread", type=int, default=None, help="deal input over this many tasks before parsing (few large files)"
    )
    p.add_argument("--once", action="store_true", help="process what is available, then stop")
    return p


def main(argv: list[str] | None = None) -> None:
    """Run one job from the command line."""
    args = parser().parse_args(argv)
    spark = _session(f"blotter-{args.job}")
    JOBS[args.job](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
