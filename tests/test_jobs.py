"""The submittable jobs, end to end on made-up files."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone

from blotter import jobs
from tests.test_csv_ingest import GOLDEN_LINES
from tests.test_lookup_and_counters import LOOKUP
from tests.test_streaming import land_topic_file, message


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write("\n".join(lines) + "\n")


def _text(folder: str) -> list[str]:
    files = sorted(f for f in glob.glob(f"{folder}/**/part-*", recursive=True))
    out = []
    for name in files:
        with open(name) as handle:
            out += handle.read().splitlines()
    return out


def test_batch_reports_job(spark, scratch):
    _write(f"{scratch}/exports/a.csv", GOLDEN_LINES)
    jobs.main(["batch-reports", "--lines", f"{scratch}/exports", "--out", f"{scratch}/out"])
    hourly = glob.glob(f"{scratch}/out/hourly_report/part-*")
    assert len(hourly) == 1
    assert _text(f"{scratch}/out/hourly_report") == ["Hour:12 Count:3", "Hour:23 Count:2", "Hour:0 Count:1"]
    assert sorted(_text(f"{scratch}/out/school_report")) == ["PRIVATE: 1", "PUBLIC: 2"]
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine")
    assert sorted(r["reason"] for r in quarantine.collect()) == ["bad_date"] * 4 + ["too_few_fields"]


def test_district_jobs_batch_and_stream(spark, scratch):
    _write(f"{scratch}/codes.csv", LOOKUP)
    records = [
        (0, datetime(2022, 1, 10, 13), message(datetime(2022, 1, 10, 12))),
        (1, datetime(2022, 1, 11, 9), message(datetime(2022, 1, 11, 8), district="002", arrest=True)),
        (2, datetime(2022, 1, 30), message(datetime(2022, 1, 29))),
        (3, datetime(2022, 1, 30, 1), b"not json"),  # made-up undecodable message
    ]
    land_topic_file(f"{scratch}/topic", "part0", records)

    jobs.main([
        "batch-district-report", "--messages", f"{scratch}/topic", "--lookup", f"{scratch}/codes.csv",
        "--out", f"{scratch}/batch",
    ])
    batch_lines = _text(f"{scratch}/batch/report")
    assert len(batch_lines) == 21
    assert os.path.isdir(f"{scratch}/batch/report/window_start_date=2022-01-04")

    jobs.main([
        "stream-district-report", "--topic-dumps", f"{scratch}/topic", "--lookup", f"{scratch}/codes.csv",
        "--out", f"{scratch}/stream", "--once",
    ])
    stream_lines = _text(f"{scratch}/stream/report/lines")
    # Windows that ended by the last arrival (2022-01-30 01:00): all seven of each of
    # the first two incidents, and the third's window ending 2022-01-30 00:00.
    assert len(stream_lines) == 15
    assert set(stream_lines) <= set(batch_lines)


def test_file_fed_report_ingest_and_counts_jobs(spark, scratch):
    _write(f"{scratch}/codes.csv", LOOKUP)
    _write(f"{scratch}/landing/a.csv", GOLDEN_LINES)
    landed = datetime(2022, 2, 1, tzinfo=timezone.utc).timestamp()
    os.utime(f"{scratch}/landing/a.csv", (landed, landed))
    jobs.main([
        "stream-district-report-from-files", "--landing", f"{scratch}/landing", "--lookup", f"{scratch}/codes.csv",
        "--out", f"{scratch}/files", "--once",
    ])
    # The export file landed on 2022-02-01, after every window of the made-up incidents ended
    # and well within the allowed lateness.
    lines = _text(f"{scratch}/files/report/lines")
    assert len(lines) == 15
    assert any(line.startswith("[2022-01-04T00:00:00.000Z : 2022-01-11T00:00:00.000Z] 001 :") for line in lines)

    jobs.main(["ingest-csv", "--landing", f"{scratch}/landing", "--out", f"{scratch}/csv", "--once"])
    table = spark.read.parquet(f"{scratch}/csv/ingested")
    assert table.where("outcome = 'kept'").count() == 6 and table.where("outcome = 'rejected'").count() == 5

    records = [
        (0, datetime(2022, 1, 10, 13), message(datetime(2022, 1, 10, 12))),
        (1, datetime(2022, 1, 11, 9), message(datetime(2022, 1, 11, 8))),
        (2, datetime(2022, 1, 11, 10), b"{"),  # made-up truncated message
    ]
    land_topic_file(f"{scratch}/topic", "part0", records)
    jobs.main(["ingest-messages", "--topic-dumps", f"{scratch}/topic", "--out", f"{scratch}/msgs", "--once"])
    ingested = spark.read.parquet(f"{scratch}/msgs/ingested")
    assert ingested.where("outcome = 'decoded'").count() == 2 and ingested.where("outcome = 'rejected'").count() == 1

    jobs.main(["stream-hourly-counts", "--topic-dumps", f"{scratch}/topic", "--out", f"{scratch}/hours", "--once"])
    snapshots = glob.glob(f"{scratch}/hours/counts/batch_id=*")
    newest = max(snapshots, key=lambda path: int(path.rsplit("=", 1)[1]))
    assert sorted(tuple(r) for r in spark.read.parquet(newest).collect()) == [(8, 1), (12, 1)]


def test_batch_reports_in_a_source_zone(spark, scratch):
    _write(f"{scratch}/exports/a.csv", GOLDEN_LINES)
    jobs.main(["batch-reports", "--lines", f"{scratch}/exports", "--out", f"{scratch}/out", "--source-zone", "America/Chicago"])
    # Chicago is six hours behind UTC in January: noon becomes 18:00 UTC, 11 PM becomes 05:00.
    assert _text(f"{scratch}/out/hourly_report") == ["Hour:18 Count:3", "Hour:5 Count:2", "Hour:6 Count:1"]
