"""Readers for raw citation and patent lines.

Both inputs arrive as lines of text: one ``citing,cited`` pair per line, or
one 23-field patent record per line. A line table has three columns:
``src_file`` (the delivered file), ``loaded_at`` (ingestion time) and
``value`` (the raw line). It can be a Parquet table of such rows or plain
text files, which get their file name and modification time as
``src_file`` and ``loaded_at``.

The schema is always declared, never inferred, and no header, quote or trim
handling is done while reading: those are decisions of the jobs downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeflow.functions.parse import citation_parts, field, patent_field_array

LINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

ASSIGNEE_SCHEMA = T.StructType(
    [
        T.StructField("assignee", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

CLASS_SCHEMA = T.StructType(
    [
        T.StructField("nclass", T.LongType(), True),
        T.StructField("cat", T.IntegerType(), True),
        T.StructField("subcat", T.IntegerType(), True),
        T.StructField("title", T.StringType(), True),
    ]
)


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a line table with the fixed ``(src_file, loaded_at, value)`` schema.

    ``fmt="parquet"`` reads a Parquet table with that schema. ``fmt="text"``
    reads text files line by line (no header handling) and takes the file
    name and modification time from the file metadata.
    """
    if fmt == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    if fmt == "text":
        raw = spark.read.format("text").option("lineSep", "\n").load(path)
        return raw.select(
            F.col("_metadata.file_name").alias("src_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            F.col("value"),
        )
    raise ValueError(f"unknown line format: {fmt}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a Parquet lookup table with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def citation_columns(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Lines to ``(src_file, loaded_at, citing, cited)``, one row per line.

    ``citing`` is the text before the first ``sep`` (the whole line without
    one) and ``cited`` the rest (``''`` without one).
    """
    citing, cited = citation_parts("value", sep)
    return lines.select("src_file", "loaded_at", citing.alias("citing"), cited.alias("cited"))


def patent_columns(lines: DataFrame) -> DataFrame:
    """Lines to ``(src_file, loaded_at, patent, grant_year, country, state)``.

    Fields 0, 1, 4 and 5 of the quote-stripped, comma-split text before the
    first tab, as strings exactly as split. A field past the end of a short
    row is NULL; a present empty field is ``''``.
    """
    f = patent_field_array("value")
    return lines.select(
        "src_file",
        "loaded_at",
        field(f, 0).alias("patent"),
        field(f, 1).alias("grant_year"),
        field(f, 4).alias("country"),
        field(f, 5).alias("state"),
    )


def read_citations(spark: SparkSession, path: str, fmt: str = "parquet", sep: str = ",") -> DataFrame:
    """Citation lines parsed into citing and cited texts, nothing dropped."""
    return citation_columns(read_lines(spark, path, fmt), sep)


def read_patents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Patent lines parsed into patent, year, country and state texts, nothing dropped."""
    return patent_columns(read_lines(spark, path, fmt))
