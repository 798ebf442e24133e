"""Patent counts over current records: by country and year, state ranks, classes.

All inputs are the output of ``patent_attributes``: one row per patent, its
newest line. Counts are of patents. Every job aggregates first and applies
windows, rollups and lookups to the aggregated rows, whose number is bounded
by countries x years or classes x years, never by the patent count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.joins import bounded_broadcast


def _dated(attrs: DataFrame) -> DataFrame:
    return attrs.where(F.col("year").isNotNull()).withColumnRenamed("year", "grant_year")


def _n() -> F.Column:
    return F.count(F.lit(1)).alias("n_patents")


def country_year_counts(attrs: DataFrame) -> DataFrame:
    """Patents per (country, grant year); a NULL country is its own group."""
    return _dated(attrs).groupBy("country", "grant_year").agg(_n())


def country_year_rollup(attrs: DataFrame) -> DataFrame:
    """Per (country, year) counts with country subtotals and a grand total.

    ``level`` tells a subtotal from a NULL country: 'country_year', 'country'
    or 'all'.
    """
    g = F.grouping_id("country", "grant_year")
    level = F.when(g == 0, "country_year").when(g == 1, "country").otherwise("all")
    counts = country_year_counts(attrs)
    return (
        counts.rollup("country", "grant_year")
        .agg(F.sum("n_patents").alias("n_patents"), level.alias("level"))
        .select("level", "country", "grant_year", "n_patents")
    )


def state_rank_by_year(attrs: DataFrame, country: str = "US", k: int = 5) -> DataFrame:
    """The ``k`` states with the most patents of ``country`` in each grant year."""
    counts = (
        _dated(attrs)
        .where((F.col("country") == country) & (F.col("state") != ""))
        .groupBy("grant_year", "state")
        .agg(_n())
    )
    w = Window.partitionBy("grant_year").orderBy(F.desc("n_patents"), F.asc("state"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("grant_year", "rank", "state", "n_patents")
    )


def cumulative_patents_by_country(attrs: DataFrame) -> DataFrame:
    """Each country's patents per year and its running total over years."""
    w = Window.partitionBy("country").orderBy("grant_year").rowsBetween(Window.unboundedPreceding, 0)
    return country_year_counts(attrs).withColumn("cumulative", F.sum("n_patents").over(w))


def country_share_by_year(attrs: DataFrame) -> DataFrame:
    """Each country's share of the year's patents."""
    w = Window.partitionBy("grant_year")
    counts = country_year_counts(attrs)
    return counts.withColumn("share", F.col("n_patents") / F.sum("n_patents").over(w))


def yoy_growth_by_country(attrs: DataFrame) -> DataFrame:
    """Change in a country's patents against the year before (NULL with none then)."""
    w = Window.partitionBy("country").orderBy("grant_year").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("n_patents").over(w), F.lit(0)).cast("bigint")
    return (
        country_year_counts(attrs)
        .withColumn("prev_patents", prev)
        .withColumn(
            "growth",
            F.when(F.col("prev_patents") != 0,
                   (F.col("n_patents") - F.col("prev_patents")) / F.col("prev_patents")),
        )
    )


def patents_by_class(attrs: DataFrame, classes: DataFrame) -> DataFrame:
    """Patents per technology class with the class title and category."""
    counts = attrs.groupBy("nclass").agg(_n())
    lookup = bounded_broadcast(classes.select("nclass", "title", "cat"))
    return counts.join(lookup, "nclass", "left").select("nclass", "title", "cat", "n_patents")


def category_year_counts(attrs: DataFrame, classes: DataFrame) -> DataFrame:
    """Patents per (category of the class table, grant year).

    Counts are taken per (class, year) first, so only that small table meets
    the class lookup.
    """
    per_class = _dated(attrs).groupBy("nclass", "grant_year").agg(_n())
    lookup = bounded_broadcast(classes.select("nclass", "cat"))
    return (
        per_class.join(lookup, "nclass", "left")
        .groupBy("cat", "grant_year")
        .agg(F.sum("n_patents").alias("n_patents"))
    )


def application_lag_by_year(attrs: DataFrame) -> DataFrame:
    """Years from application to grant per grant year: count, mean and maximum."""
    kept = _dated(attrs).where(F.col("app_year") > 0)
    lag = F.col("grant_year") - F.col("app_year")
    return kept.groupBy("grant_year").agg(
        _n(), F.avg(lag).alias("mean_lag"), F.max(lag).alias("max_lag")
    )


def claims_by_category(attrs: DataFrame) -> DataFrame:
    """Claims per patent by the category the patent line states."""
    kept = attrs.where(F.col("claims") >= 0)
    return kept.groupBy("cat").agg(
        _n(),
        F.sum("claims").cast("bigint").alias("total_claims"),
    ).withColumn("avg_claims", F.col("total_claims") / F.col("n_patents"))


_ATTRS = sql.PATENT_ATTRIBUTES
_DATED = f"SELECT *, year AS grant_year FROM ({_ATTRS}) WHERE year IS NOT NULL"
_CY = f"SELECT country, grant_year, count(*) AS n_patents FROM ({_DATED}) GROUP BY country, grant_year"

COUNTRY_YEAR_COUNTS_SQL = _CY

COUNTRY_YEAR_ROLLUP_SQL = f"""
SELECT CASE grouping(country, grant_year) WHEN 0 THEN 'country_year' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, grant_year, sum(n_patents)::BIGINT AS n_patents
FROM ({_CY}) GROUP BY ROLLUP (country, grant_year)
"""

STATE_RANK_BY_YEAR_SQL = f"""
SELECT grant_year, rank, state, n_patents FROM (
  SELECT grant_year, state, n_patents,
         CAST(row_number() OVER (PARTITION BY grant_year ORDER BY n_patents DESC, state) AS INTEGER) AS rank
  FROM (SELECT grant_year, state, count(*) AS n_patents FROM ({_DATED})
        WHERE country = 'US' AND state <> '' GROUP BY grant_year, state)
) WHERE rank <= 5
"""

CUMULATIVE_PATENTS_BY_COUNTRY_SQL = f"""
SELECT country, grant_year, n_patents,
       sum(n_patents) OVER (PARTITION BY country ORDER BY grant_year)::BIGINT AS cumulative
FROM ({_CY})
"""

COUNTRY_SHARE_BY_YEAR_SQL = f"""
SELECT country, grant_year, n_patents, n_patents / sum(n_patents) OVER (PARTITION BY grant_year) AS share
FROM ({_CY})
"""

YOY_GROWTH_BY_COUNTRY_SQL = f"""
SELECT a.country, a.grant_year, a.n_patents, coalesce(b.n_patents, 0) AS prev_patents,
       CASE WHEN coalesce(b.n_patents, 0) <> 0 THEN (a.n_patents - b.n_patents) / b.n_patents END AS growth
FROM ({_CY}) a LEFT JOIN ({_CY}) b
  ON a.country IS NOT DISTINCT FROM b.country AND b.grant_year = a.grant_year - 1
"""

PATENTS_BY_CLASS_SQL = f"""
SELECT a.nclass, c.title, c.cat, a.n_patents
FROM (SELECT nclass, count(*) AS n_patents FROM ({_ATTRS}) GROUP BY nclass) a
LEFT JOIN patent_classes c ON a.nclass = c.nclass
"""

CATEGORY_YEAR_COUNTS_SQL = f"""
SELECT c.cat, a.grant_year, count(*) AS n_patents
FROM ({_DATED}) a LEFT JOIN patent_classes c ON a.nclass = c.nclass
GROUP BY c.cat, a.grant_year
"""

APPLICATION_LAG_BY_YEAR_SQL = f"""
SELECT grant_year, count(*) AS n_patents, avg(grant_year - app_year) AS mean_lag,
       max(grant_year - app_year) AS max_lag
FROM ({_DATED}) WHERE app_year > 0 GROUP BY grant_year
"""

CLAIMS_BY_CATEGORY_SQL = f"""
SELECT cat, count(*) AS n_patents, sum(claims)::BIGINT AS total_claims, sum(claims) / count(*) AS avg_claims
FROM ({_ATTRS}) WHERE claims >= 0 GROUP BY cat
"""
