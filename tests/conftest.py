from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import INCIDENT_LINES, INCIDENT_MESSAGES, OFFENSE_CODE_LINES


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def lines_frame(spark: SparkSession, lines: list[str], source_file: str = "exports/test.csv") -> DataFrame:
    landed = datetime(2022, 2, 1)
    return spark.createDataFrame([(source_file, landed, line) for line in lines], INCIDENT_LINES)


def code_lines_frame(spark: SparkSession, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([("reference/codes.csv", line) for line in lines], OFFENSE_CODE_LINES)


def messages_frame(spark: SparkSession, values: list, start: datetime = datetime(2022, 1, 10, 1)) -> DataFrame:
    rows = []
    for offset, value in enumerate(values):
        raw = value.encode("utf-8") if isinstance(value, str) else value
        rows.append(("crimes", 0, offset, start, b"k", raw))
    return spark.createDataFrame(rows, INCIDENT_MESSAGES)


def fields_of(line: str) -> list[str]:
    """The split rule by its definition: a comma ends a field if an even number of quotes follows it."""
    fields, start = [], 0
    for at, letter in enumerate(line):
        if letter == "," and line.count('"', at) % 2 == 0:
            fields.append(line[start:at])
            start = at + 1
    return [*fields, line[start:]]
