"""Current patent records: the newest line of each patent, as typed columns.

A patent may have several lines: a late first delivery, amended lines in
correction files, and exact repeats. Its current line is the one with the
latest ``loaded_at``; equal load times go to the greatest line text by bytes.
Only lines whose number is an integer > 0 take part.

The choice is a ``max`` over a struct ordered ``(loaded_at, value, src_file)``
grouped by patent number, so Spark keeps one candidate per patent per task
before the shuffle instead of sorting every line of a patent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.parse import field, grant_date, int32, patent_field_array, patent_first_field, positive_id

RECORD_COLUMNS = [
    "patent", "grant_year", "grant_date", "app_year", "country", "state", "assignee",
    "asscode", "claims", "nclass", "cat", "subcat", "loaded_at", "src_file",
]


def patent_number(value: Column | str = "value") -> Column:
    """The patent number of a line: field 0 as a bigint when an integer > 0."""
    return positive_id(patent_first_field(value))


def typed_fields(value: Column | str = "value") -> list[Column]:
    """The typed record columns parsed from one line's text (without patent and load columns)."""
    f = patent_field_array(value)
    return [
        int32(field(f, 1)).alias("grant_year"),
        grant_date(field(f, 2)).alias("grant_date"),
        int32(field(f, 3)).alias("app_year"),
        field(f, 4).alias("country"),
        field(f, 5).alias("state"),
        int32(field(f, 6)).cast("bigint").alias("assignee"),
        int32(field(f, 7)).alias("asscode"),
        int32(field(f, 8)).alias("claims"),
        int32(field(f, 9)).cast("bigint").alias("nclass"),
        int32(field(f, 10)).alias("cat"),
        int32(field(f, 11)).alias("subcat"),
    ]


def candidate_lines(lines: DataFrame) -> DataFrame:
    """``(patent, loaded_at, value, src_file)`` of every line with a number > 0."""
    return (
        lines.select(patent_number("value").alias("patent"), "loaded_at", "value", "src_file")
        .where(F.col("patent").isNotNull())
    )


def newest_per_patent(candidates: DataFrame) -> DataFrame:
    """One ``(patent, loaded_at, value, src_file)`` per patent: the newest line."""
    best = F.max(F.struct("loaded_at", "value", "src_file")).alias("_best")
    return candidates.groupBy("patent").agg(best).select("patent", "_best.*")


def records_from_lines(chosen: DataFrame) -> DataFrame:
    """Typed records from chosen ``(patent, loaded_at, value, src_file)`` rows."""
    return chosen.select("patent", *typed_fields("value"), "loaded_at", "src_file")


def current_records(lines: DataFrame) -> DataFrame:
    """The current record of every patent, with the columns of ``RECORD_COLUMNS``."""
    return records_from_lines(newest_per_patent(candidate_lines(lines)))


def current_with_value(lines: DataFrame) -> DataFrame:
    """Current records plus the chosen line text, which later merges compare."""
    chosen = newest_per_patent(candidate_lines(lines))
    return chosen.select("patent", *typed_fields("value"), "loaded_at", "src_file", "value")


def split_once(lines: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the fields of each line's ``value``, as ``fields``.

    Spark copies plain expressions into every column and filter that uses them, and would split the line anew for
    each. It evaluates what it explodes only once, here an array that holds nothing but the fields.
    """
    return lines.select(*keep, F.explode(F.array(patent_field_array("value"))).alias("fields"))


def patent_attributes(lines: DataFrame) -> DataFrame:
    """Current records with the derived attributes most jobs use.

    ``year`` is the grant year when it is an integer > 0 (else NULL) and
    ``grant_day`` the grant date as a day count since 1960-01-01.
    """
    f = F.col("fields")
    chosen = split_once(newest_per_patent(candidate_lines(lines)), "patent")
    return chosen.select(
        "patent",
        F.when(int32(field(f, 1)) > 0, int32(field(f, 1))).alias("year"),
        int32(field(f, 2)).alias("grant_day"),
        int32(field(f, 3)).alias("app_year"),
        field(f, 4).alias("country"),
        field(f, 5).alias("state"),
        int32(field(f, 6)).cast("bigint").alias("assignee"),
        int32(field(f, 8)).alias("claims"),
        int32(field(f, 9)).cast("bigint").alias("nclass"),
        int32(field(f, 10)).alias("cat"),
    )


def _i(i: int) -> str:
    return sql.int32(sql.patent_field(i))


UPSERT_PATENTS_SQL = f"""
SELECT c.patent,
       {_i(1)} AS grant_year,
       CAST(DATE '1960-01-01' + {_i(2)} AS DATE) AS grant_date,
       {_i(3)} AS app_year,
       {sql.patent_field(4)} AS country,
       {sql.patent_field(5)} AS state,
       CAST({_i(6)} AS BIGINT) AS assignee,
       {_i(7)} AS asscode,
       {_i(8)} AS claims,
       CAST({_i(9)} AS BIGINT) AS nclass,
       {_i(10)} AS cat,
       {_i(11)} AS subcat,
       c.loaded_at, c.src_file
FROM ({sql.CURRENT_LINES}) c
"""
