"""Jobs over patent lines: counts by country, state and year, and country lists.

Inputs are ``(patent, grant_year, country, state)`` text columns as
``read_patents`` gives them. Each job applies its own filter, because they
keep different rows: the number must be an integer of any sign, the year
(when used) an integer > 0, and codes match exactly, case and spaces kept.
A field beyond a short row is NULL, and a job that needs it drops the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.lists import sorted_joined
from citeflow.operators.cleaning import valid_patents, with_valid_year


def _count(df: DataFrame, key: str, out: str = "n_patents") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def count_by_country(patents: DataFrame) -> DataFrame:
    """Patent lines per country code, the empty code included."""
    return _count(valid_patents(patents).where(F.col("country").isNotNull()), "country")


def count_by_state(patents: DataFrame, country: str = "US") -> DataFrame:
    """Patent lines per non-empty state code among lines of ``country``."""
    kept = valid_patents(patents).where((F.col("country") == country) & (F.col("state") != ""))
    return _count(kept, "state")


def count_by_year(patents: DataFrame) -> DataFrame:
    """Patent lines per grant year; ``01987`` and ``1987`` are one year."""
    return _count(with_valid_year(valid_patents(patents)), "grant_year")


def count_state_by_year(patents: DataFrame, state: str = "CA") -> DataFrame:
    """Patent lines per grant year whose state code is ``state``, any country."""
    return count_by_year(patents.where(F.col("state") == state))


def patents_by_country(patents: DataFrame) -> DataFrame:
    """For each country code, its patent texts sorted by bytes and comma-joined."""
    kept = valid_patents(patents).where(F.col("country").isNotNull())
    return sorted_joined(kept, "country", "patent", "patents")


def patents_by_country_chunked(patents: DataFrame, n: int = 64) -> DataFrame:
    """The per-country lists split into at most ``n`` chunks per country.

    A patent text always lands in bucket ``pmod(xxhash64(text), n)``, the
    same in every run, so the hot US list is spread over ``n`` rows and
    ``n`` tasks. Joining a country's chunks gives the full list back.
    """
    kept = valid_patents(patents).where(F.col("country").isNotNull())
    bucket = F.pmod(F.xxhash64("patent"), F.lit(n)).cast("int")
    return (
        kept.groupBy("country", bucket.alias("bucket"))
        .agg(F.array_join(F.array_sort(F.collect_list("patent")), ",").alias("patents"))
    )


# Reference statements over the raw ``patent_lines`` table, for checking the
# jobs above against DuckDB.
_PARSED = (
    f"SELECT {sql.patent_field(0)} AS patent, {sql.patent_field(1)} AS grant_year, "
    f"{sql.patent_field(4)} AS country, {sql.patent_field(5)} AS state FROM patent_lines"
)
_VALID = f"{sql.int32('patent')} IS NOT NULL"

COUNT_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS n_patents FROM ({_PARSED})
WHERE {_VALID} AND country IS NOT NULL GROUP BY country
"""

COUNT_BY_STATE_SQL = f"""
SELECT state, count(*) AS n_patents FROM ({_PARSED})
WHERE {_VALID} AND country = 'US' AND state <> '' GROUP BY state
"""

COUNT_BY_YEAR_SQL = f"""
SELECT {sql.int32('grant_year')} AS grant_year, count(*) AS n_patents FROM ({_PARSED})
WHERE {_VALID} AND {sql.int32('grant_year')} > 0 GROUP BY 1
"""

COUNT_STATE_BY_YEAR_SQL = f"""
SELECT {sql.int32('grant_year')} AS grant_year, count(*) AS n_patents FROM ({_PARSED})
WHERE {_VALID} AND state = 'CA' AND {sql.int32('grant_year')} > 0 GROUP BY 1
"""

PATENTS_BY_COUNTRY_SQL = f"""
SELECT country, string_agg(patent, ',' ORDER BY patent) AS patents FROM ({_PARSED})
WHERE {_VALID} AND country IS NOT NULL GROUP BY country
"""
