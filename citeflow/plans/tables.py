"""Where the input tables of a data folder live, and how to load them.

A data folder holds one Parquet table per input: ``cite_lines``,
``patent_lines``, ``assignee_names`` and ``patent_classes``. Every loader
declares its schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.sources.lines import ASSIGNEE_SCHEMA, CLASS_SCHEMA, read_lines, read_table


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def cite_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, table_path(root, "cite_lines"))


def patent_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, table_path(root, "patent_lines"))


def assignee_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "assignee_names"), ASSIGNEE_SCHEMA)


def patent_classes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "patent_classes"), CLASS_SCHEMA)
