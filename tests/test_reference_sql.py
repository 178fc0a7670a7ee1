"""Each batch query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import collections
from datetime import datetime, timedelta

import duckdb
import pytest

from blotter.plans import batch
from blotter.plans.reference_sql import reference_sql
from blotter.sources.offense_codes import InvalidLookup

TABLES = ["incident_lines", "incident_messages", "offense_code_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{tables_dir}/{table}.parquet')")
    return con


def rounded(rows: collections.Counter) -> collections.Counter:
    """Without differences in the last digits, which depend on the order of additions."""
    return collections.Counter({tuple(round(x, 9) if isinstance(x, float) else x for x in row): n for row, n in rows.items()})


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("name", ["incident_csv_ingest", "csv_reject_reasons", "incident_message_decode", "message_reject_reasons", "reject_summary"])
def test_odd_tables_match_reference_sql(spark, data_dir, name):
    odd = f"{data_dir}/odd"
    expected = collections.Counter(tuple(r) for r in duck(odd).sql(reference_sql()[name]).fetchall())
    got = collections.Counter(tuple(r) for r in getattr(batch, name)(spark, odd).collect())
    assert got == expected


def test_odd_lookup_with_repeated_codes_fails(spark, data_dir):
    with pytest.raises(InvalidLookup):
        batch.district_counts(spark, f"{data_dir}/odd")


def test_as_of_far_after_the_data_reports_nothing(spark, small):
    assert batch.as_of_district_stats(spark, small, as_of=datetime(2040, 1, 1)).count() == 0


def test_enrichment_keeps_one_row_per_decoded_message(spark, small):
    decoded = batch.incident_message_decode(spark, small)
    enriched = batch.enrich_index_code(spark, small)
    assert enriched.count() == decoded.count()
    assert enriched.select("kafka_partition", "kafka_offset").distinct().count() == decoded.count()


def test_reject_summary_adds_up_to_each_table(spark, small):
    summary = {(r["source"], r["reason"]): r["row_count"] for r in batch.reject_summary(spark, small).collect()}
    lines = spark.read.parquet(f"{small}/incident_lines.parquet").count()
    messages = spark.read.parquet(f"{small}/incident_messages.parquet").count()
    assert sum(n for (source, _), n in summary.items() if source == "incident_lines") == lines
    assert sum(n for (source, _), n in summary.items() if source == "incident_messages") == messages


def test_file_summary_adds_up_per_file(spark, small):
    for row in batch.file_ingest_summary(spark, small).collect():
        assert row["kept"] + row["too_few_fields"] + row["bad_date"] == row["lines"]


def test_window_totals_are_seven_per_message(spark, small):
    decoded = batch.incident_message_decode(spark, small).count()
    totals = batch.merge_daily_counts(spark, small).agg({"total": "sum"}).first()[0]
    assert totals == 7 * decoded


def test_top_hours_keeps_the_k_busiest(spark, small):
    everything = [(r["hour"], r["total"]) for r in batch.top_hours(spark, small).orderBy("rank").collect()]
    top = [(r["hour"], r["total"], r["rank"]) for r in batch.top_hours(spark, small, k=5).orderBy("rank").collect()]
    assert [(h, t) for h, t, _ in top] == everything[:5]
    assert [rank for _, _, rank in top] == [1, 2, 3, 4, 5]


def test_future_bound_is_a_parameter(spark, small):
    default = batch.future_dated_messages(spark, small).count()
    wide = batch.future_dated_messages(spark, small, bound=timedelta(days=3650)).count()
    narrow = batch.future_dated_messages(spark, small, bound=timedelta(0)).count()
    assert wide <= default <= narrow


def test_batch_analysis_holds_both_reports(spark, small):
    both = sorted((r["report"], r["line"]) for r in batch.batch_crime_analysis(spark, small).collect())
    hours = [("hours", r["line"]) for r in batch.hourly_report(spark, small).collect()]
    schools = [("schools", r["line"]) for r in batch.school_report(spark, small).collect()]
    assert both == sorted(hours + schools)
