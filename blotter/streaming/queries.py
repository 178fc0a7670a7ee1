"""Streaming jobs run to completion over stored tables, returning what they wrote.

Each function treats a stored table as the stream's source (the topic dump
or the export lines), runs the real streaming queries under a fresh folder
in the shared checkpoint location until all is read, and returns the job's
published result as a batch frame.  District reports replay the records as
they arrived (:mod:`blotter.streaming.replay`), so that windows are
published when they close and again on late data.  The same building blocks
run continuously against Kafka or a landing folder in :mod:`blotter.jobs`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.timestamps import utc
from blotter.plans import tables
from blotter.plans.batch import latest_arrival, load_codes
from blotter.schemas import INCIDENT_COLUMNS, RATE_COLUMNS, WINDOW_STATS_COLUMNS
from blotter.session import new_run_dir, use_utc
from blotter.sources import incident_csv, incident_messages
from blotter.sources.offense_codes import OffenseCodes
from blotter.streaming import  merging, running_counts
from blotter.streaming.replay import AT_ONCE, Replay, step_start


def _cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
