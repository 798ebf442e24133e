"""Cleaning filters and the quarantines of rejected lines.

The counting jobs keep different rows, so each filter is a separate step:

* ``with_valid_citing``: citing is an integer > 0; cited is not checked.
* ``valid_citations``: both ends are integers > 0.
* ``valid_patents``: the patent number is an integer of any sign.
* ``with_valid_year``: the grant year is an integer > 0, converted to int.

Rejected rows vanish from the counts; the quarantine functions list them
with a reason so that a load can be audited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.parse import (
    DIGITS_PATTERN,
    citation_parts,
    field,
    first_field,
    int32,
    patent_field_array,
)


def with_valid_citing(citations: DataFrame) -> DataFrame:
    """Citations whose citing text is an integer > 0 (drops headers and blank lines)."""
    return citations.where(int32("citing") > 0)


def valid_citations(citations: DataFrame) -> DataFrame:
    """Citations whose citing and cited texts are both integers > 0."""
    return citations.where((int32("citing") > 0) & (int32("cited") > 0))


def valid_patents(patents: DataFrame) -> DataFrame:
    """Patent rows whose patent number is an integer, zero and negatives included."""
    return patents.where(int32("patent").isNotNull())


def with_valid_year(patents: DataFrame) -> DataFrame:
    """Patent rows with an integer year > 0, the year converted to int."""
    return patents.withColumn("grant_year", int32("grant_year")).where(F.col("grant_year") > 0)


def citation_reason(value: str = "value"):
    """``NULL`` for a valid citation line, else ``'bad_citing'`` or ``'bad_cited'``."""
    citing, cited = citation_parts(value)
    return (
        F.when(~F.coalesce(int32(citing) > 0, F.lit(False)), F.lit("bad_citing"))
        .when(~F.coalesce(int32(cited) > 0, F.lit(False)), F.lit("bad_cited"))
    )


def citation_quarantine(lines: DataFrame) -> DataFrame:
    """Citation lines the counting jobs reject, with the reason, repeats kept."""
    return (
        lines.select("src_file", "loaded_at", "value", citation_reason("value").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def patent_reason(value: str = "value"):
    """``NULL`` for a patent line with a valid number and year, else the reason."""
    f = patent_field_array(value)
    patent_ok = int32(field(f, 0)).isNotNull()
    year_ok = F.coalesce(int32(field(f, 1)) > 0, F.lit(False))
    return F.when(~patent_ok, F.lit("bad_patent")).when(~year_ok, F.lit("bad_year"))


def patent_quarantine(lines: DataFrame) -> DataFrame:
    """Patent lines rejected for a bad number or a bad year, with the reason."""
    return (
        lines.select("src_file", "loaded_at", "value", patent_reason("value").alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def _tag(lines: DataFrame, source: str) -> DataFrame:
    keep = first_field("value").rlike(DIGITS_PATTERN)
    return lines.select(
        F.lit(source).alias("source"), "src_file", "loaded_at", "value", keep.alias("_keep")
    )


def tag_metadata_lines(cite_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Both raw tables in one, with ``_keep`` true where the line starts with a number.

    A line is data when its first comma-separated field is one or more ASCII
    digits and nothing else; headers and other metadata fail.
    """
    return _tag(cite_lines, "cite_lines").unionByName(_tag(patent_lines, "patent_lines"))


def strip_metadata_lines(cite_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """The data lines of both raw tables, with the table they came from."""
    return tag_metadata_lines(cite_lines, patent_lines).where("_keep").drop("_keep")


def metadata_lines(cite_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """The metadata lines set aside by ``strip_metadata_lines``."""
    return tag_metadata_lines(cite_lines, patent_lines).where("NOT _keep").drop("_keep")


# Reference statements.
_CITE_REASON = f"""CASE WHEN coalesce({sql.int32(sql.CITING)} > 0, false) = false THEN 'bad_citing'
     WHEN coalesce({sql.int32(sql.CITED)} > 0, false) = false THEN 'bad_cited' END"""

CITATION_QUARANTINE_SQL = f"""
SELECT src_file, loaded_at, value, reason FROM (SELECT *, {_CITE_REASON} AS reason FROM cite_lines)
WHERE reason IS NOT NULL
"""

PATENT_QUARANTINE_SQL = f"""
SELECT src_file, loaded_at, value, reason FROM (
  SELECT *, CASE WHEN {sql.int32(sql.patent_field(0))} IS NULL THEN 'bad_patent'
                 WHEN coalesce({sql.int32(sql.patent_field(1))} > 0, false) = false THEN 'bad_year' END AS reason
  FROM patent_lines) WHERE reason IS NOT NULL
"""

STRIP_METADATA_LINES_SQL = """
SELECT 'cite_lines' AS source, src_file, loaded_at, value FROM cite_lines
WHERE regexp_full_match(split_part(value, ',', 1), '[0-9]+')
UNION ALL
SELECT 'patent_lines', src_file, loaded_at, value FROM patent_lines
WHERE regexp_full_match(split_part(value, ',', 1), '[0-9]+')
"""

READ_CITATIONS_SQL = f"SELECT src_file, loaded_at, {sql.CITING} AS citing, {sql.CITED} AS cited FROM cite_lines"

READ_PATENTS_SQL = f"""
SELECT src_file, loaded_at, {sql.patent_field(0)} AS patent, {sql.patent_field(1)} AS grant_year,
       {sql.patent_field(4)} AS country, {sql.patent_field(5)} AS state FROM patent_lines
"""
