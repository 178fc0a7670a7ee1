"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from blotter.plans import batch

BATCH_QUERIES = [
    "incident_csv_ingest", "csv_reject_reasons", "file_ingest_summary", "hourly_counts", "top_hours",
    "school_incidents", "school_type_labels", "school_counts", "hourly_report", "school_report",
    "batch_crime_analysis", "hourly_counts_source_zone", "dst_gap_dates", "incident_message_decode",
    "message_reject_reasons", "hourly_counts_from_messages", "school_counts_from_messages",
    "future_dated_messages", "offense_code_load", "enrich_index_code", "unmatched_offense_codes",
    "district_counts", "district_rates", "daily_district_counts", "merge_daily_counts",
    "sliding_window_assignment", "batch_district_report", "format_window_report", "district_window_stats",
    "late_dropped_assignments", "as_of_district_stats", "closed_window_panes", "window_report_pane_lines",
    "reject_summary", "latest_incident_versions", "incident_corrections", "hourly_counts_sql",
    "latest_message_versions", "district_trend", "late_arrival_profile",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plans(spark, small, name):
    text = plan(getattr(batch, name)(spark, small))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_split_runs_in_one_generator_and_never_in_a_filter(spark, small):
    lines = [line for line in plan(batch.hourly_counts(spark, small)).splitlines() if "regexp_extract_all" in line]
    assert len(lines) == 1 and "Generate" in lines[0]


def test_decoder_parses_each_message_once(spark, small):
    lines = [line for line in plan(batch.incident_message_decode(spark, small)).splitlines() if "parseJson" in line]
    assert len(lines) == 1 and "Generate" in lines[0]


def test_scan_reads_only_needed_columns(spark, small):
    text = plan(batch.hourly_counts(spark, small))
    assert "ReadSchema: struct<line:string>" in text


def test_enrichment_broadcasts_the_checked_lookup(spark, small):
    text = plan(batch.enrich_index_code(spark, small))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_windows_are_spread_after_the_daily_aggregate(spark, small):
    lines = plan(batch.batch_district_report(spark, small)).splitlines()
    spread = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    daily = [i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_count" in line]
    assert daily and all(i > spread for i in daily)
    assert "Expand" not in "\n".join(lines)
