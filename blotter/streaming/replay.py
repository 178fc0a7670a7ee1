"""Replay stored records as they arrived: in steps of time, one micro-batch each.

A stream that reads years of stored history at once sees everything arrive
together, so it reports each window once, with all late data in it.  A
replay lands the records step by step and lets the running jobs catch up in
between, so they publish what they would have published at the time.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.timestamps import utc
from blotter.session import move_folder

#: Jobs keep running and take up what lands at once.
AT_ONCE = {"processingTime": "0 seconds"}

# Stands for the step before the first cut: no stored time is that early.
_EARLIEST = -(1 << 62)


def step_start(arrival: Column, cuts: list[datetime] | str) -> Column:
    """Start of the step that an arrival time falls into, in epoch microseconds.

    ``cuts`` are the times between steps (UTC; a record at a cut falls after
    it), or a calendar unit such as ``quarter`` for steps of that length.
    """
    if isinstance(cuts, str):
        return F.coalesce(F.unix_micros(F.date_trunc(cuts, arrival)), F.lit(_EARLIEST))
    start = F.lit(_EARLIEST)
    for micros in (F.unix_micros(cut) for cut in map(utc, sorted(cuts))):
        start = F.when(F.unix_micros(arrival) >= micros, micros).otherwise(start)
    return start


class Replay:
    """Stored records cut into steps under ``folder``; steps without records are left out."""

    def __init__(self, records: DataFrame, start: Column, folder: str):
        self.spark = records.sparkSession
        self.folder = folder
        records.withColumn("step", start).write.partitionBy("step").parquet(f"{folder}/steps")
        #: Start of each step in epoch microseconds, earliest first.
        self.steps = sorted(row["step"] for row in self.spark.read.schema("step bigint").parquet(f"{folder}/steps").distinct().collect())

    @property
    def landing(self) -> str:
        """What a file stream reads to see the steps land."""
        return f"{self.folder}/landed/*"

    def run(self, *jobs: Callable[[], StreamingQuery]) -> None:
        """Land each step once all jobs have taken up the one before.

        Each job reads the landing folder or what the jobs before it write,
        and starts when they have written the first step.  A step that all
        have taken up leaves the landing folder, so that looking for new
        files takes as long at the last step as at the first.
        """
        running: list[StreamingQuery] = []
        try:
            for number, step in enumerate(self.steps):
                landed = f"{self.folder}/landed/{number:06d}"
                move_folder(self.spark, f"{self.folder}/steps/step={step}", landed)
                for at, job in enumerate(jobs):
                    if at == len(running):
                        running.append(job())
                    running[at].processAllAvailable()
                move_folder(self.spark, landed, f"{self.folder}/taken/{number:06d}")
        finally:
            for query in running:
                query.stop()
