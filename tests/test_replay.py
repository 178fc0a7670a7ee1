"""Replaying stored records step by step."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from blotter.streaming.replay import Replay


def test_landing_folder_holds_only_the_step_to_take_up(spark, scratch):
    """Looking for new files must not take longer with every step."""
    replay = Replay(spark.range(20), F.col("id") % 5, f"{scratch}/replay")
    landed, seen = f"{scratch}/replay/landed", []

    class Job:
        def processAllAvailable(self):
            rows = [row["id"] % 5 for row in spark.read.parquet(replay.landing).collect()]
            seen.append((len(os.listdir(landed)), sorted(rows)))

        def stop(self):
            pass

    replay.run(Job)
    assert seen == [(1, [step] * 4) for step in range(5)]
