"""Shared test session and inputs.

Tests build their own small line tables; tests over the sample data folders
read the folder holding sf0.001, sf0.01 and sf0.1 from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from citeflow.session import SESSION_CONF
from citeflow.sources.lines import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="citeflow-tests-")
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("citeflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
    )
    for k, v in SESSION_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="citeflow-run-")


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


T0 = dt.datetime(2000, 1, 1)


def lines_df(spark, values, src_file="f.txt", loaded_at=T0):
    """A line table with one row per text, all from one file and load time."""
    rows = [(src_file, loaded_at, v) for v in values]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
