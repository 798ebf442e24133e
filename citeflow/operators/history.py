"""Every version of each patent's record, with the time it held.

Amended lines arrive years after a grant, so a report made before the amendment can only be reproduced
from the record as it was. A version begins with the line that changed the record and ends where the
next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.parse import field, int32, patent_field_array
from citeflow.operators.current import candidate_lines, typed_fields
from citeflow.session import materialize

ALWAYS, NEVER = "0001-01-01 00:00:00", "9999-12-31 00:00:00"


def record_history(lines: DataFrame) -> DataFrame:
    """One row per version: the record's fields, ``valid_from`` and ``valid_to`` (null for the version in force).

    Of several lines of a patent with one load time only the greatest text counts. Lines that repeat the
    record before them begin no version; a return to earlier content does.
    """
    told = candidate_lines(lines).groupBy("patent", "loaded_at").agg(F.max("value").alias("value"))
    rows = told.select("patent", *typed_fields("value"), F.col("loaded_at").alias("valid_from"))
    by_time = Window.partitionBy("patent").orderBy("valid_from")
    record = F.struct(*[c for c in rows.columns if c != "valid_from"])
    changed = rows.withColumn("_changed", ~record.eqNullSafe(F.lag(record).over(by_time))).where("_changed").drop("_changed")
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_time))


def records_at(history: DataFrame, time) -> DataFrame:
    """The records in force at ``time``."""
    time = F.lit(time).cast("timestamp")
    return history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).drop("valid_from", "valid_to")


def citations_with_records(edges: DataFrame, lines: DataFrame) -> DataFrame:
    """``edges`` (``citing, cited, loaded_at``) with country, assignee and class of both patents as on record at ``loaded_at``.

    The columns are null before a patent's first line. ``revised`` tells whether any of them differs from today's
    record, so patent lines that arrive later change nothing else.
    """
    told = candidate_lines(lines).groupBy("patent", "loaded_at").agg(F.max("value").alias("value"))
    f = patent_field_array("value")
    record = F.struct(field(f, 4).alias("country"), int32(field(f, 6)).cast("long").alias("assignee"), int32(field(f, 9)).cast("long").alias("nclass"))
    by_time = Window.partitionBy("patent").orderBy("loaded_at")
    rows = told.select("patent", "loaded_at", record.alias("record")).select(
        "patent", "loaded_at", "record", F.lag("loaded_at").over(by_time).isNull().alias("opens"),
        F.coalesce(F.lead("loaded_at").over(by_time), F.lit(NEVER).cast("timestamp")).alias("until"),
        F.last("record").over(by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("latest"))
    # Before its first dated line a patent has a version without a record, so that every citation meets exactly one.
    start, nothing = F.lit(ALWAYS).cast("timestamp"), F.lit(None).cast("struct<country: string, assignee: bigint, nclass: bigint>")
    dated = rows.where(F.col("loaded_at").isNotNull())
    before = dated.where("opens").select("patent", start.alias("since"), F.col("loaded_at").alias("until"), nothing.alias("record"), "latest")
    undated = rows.where(F.col("loaded_at").isNull() & (F.col("until") == F.lit(NEVER).cast("timestamp")))
    versions = dated.select("patent", F.col("loaded_at").alias("since"), "until", "record", "latest").unionByName(before)
    versions = versions.unionByName(undated.select("patent", start.alias("since"), "until", nothing.alias("record"), "latest"))
    # Written, so that the join on a patent that very many cite can be split.
    versions = materialize(versions, "record_versions")
    found = edges.select("citing", "cited", "loaded_at", F.coalesce("loaded_at", start).alias("at"))
    for end in ("citing", "cited"):
        side = versions.select(F.col("patent").alias("of"), "since", "until", F.col("record").alias(f"{end}_record"), F.col("latest").alias(f"{end}_latest"))
        found = found.join(side, (F.col(end) == F.col("of")) & (F.col("since") <= F.col("at")) & (F.col("at") < F.col("until")), "left").drop("of", "since", "until")
    values = [(end, c) for end in ("citing", "cited") for c in ("country", "assignee", "nclass")]
    same = [F.col(f"{end}_record.{c}").eqNullSafe(F.col(f"{end}_latest.{c}")) for end, c in values]
    return found.select("citing", "cited", "loaded_at", *[F.col(f"{end}_record.{c}").alias(f"{end}_{c}") for end, c in values],
                        (~F.forall(F.array(*same), lambda x: x)).alias("revised"))


def _i(k: int) -> str:
    return sql.int32(sql.patent_field(k))


PATENT_RECORD_HISTORY_SQL = f"""
WITH told AS (
  SELECT CAST({_i(0)} AS BIGINT) AS patent, loaded_at, max(value) AS value
  FROM patent_lines WHERE {_i(0)} > 0 GROUP BY 1, 2),
records AS (
  SELECT patent, {_i(1)} AS grant_year, CAST(DATE '1960-01-01' + {_i(2)} AS DATE) AS grant_date, {_i(3)} AS app_year,
         {sql.patent_field(4)} AS country, {sql.patent_field(5)} AS state, CAST({_i(6)} AS BIGINT) AS assignee, {_i(7)} AS asscode,
         {_i(8)} AS claims, CAST({_i(9)} AS BIGINT) AS nclass, {_i(10)} AS cat, {_i(11)} AS subcat, loaded_at AS valid_from
  FROM told),
texts AS (
  SELECT *, array_to_string([coalesce(CAST(x AS VARCHAR), chr(0)) FOR x IN
            [CAST(grant_year AS VARCHAR), CAST(grant_date AS VARCHAR), CAST(app_year AS VARCHAR), country, state, CAST(assignee AS VARCHAR),
             CAST(asscode AS VARCHAR), CAST(claims AS VARCHAR), CAST(nclass AS VARCHAR), CAST(cat AS VARCHAR), CAST(subcat AS VARCHAR)]], '|') AS said
  FROM records),
changes AS (
  SELECT *, said IS DISTINCT FROM lag(said) OVER (PARTITION BY patent ORDER BY valid_from) AS changed FROM texts)
SELECT patent, grant_year, grant_date, app_year, country, state, assignee, asscode, claims, nclass, cat, subcat, valid_from,
       lead(valid_from) OVER (PARTITION BY patent ORDER BY valid_from) AS valid_to
FROM changes WHERE changed
"""

CITATION_RECORDS_AS_OF_SQL = f"""
WITH e AS MATERIALIZED (
  SELECT row_number() OVER () AS id, CAST({sql.int32(sql.CITING)} AS BIGINT) AS citing, CAST({sql.int32(sql.CITED)} AS BIGINT) AS cited, loaded_at
  FROM cite_lines WHERE {sql.int32(sql.CITING)} > 0 AND {sql.int32(sql.CITED)} > 0),
r AS MATERIALIZED (
  SELECT CAST({_i(0)} AS BIGINT) AS patent, loaded_at, value, {{'c': {sql.patent_field(4)}, 'a': CAST({_i(6)} AS BIGINT), 'n': CAST({_i(9)} AS BIGINT)}} AS r
  FROM patent_lines WHERE {_i(0)} > 0),
x AS (SELECT e.id, arg_max(r.r, (r.loaded_at, r.value)) AS r FROM e JOIN r ON r.patent = e.citing AND r.loaded_at <= e.loaded_at GROUP BY 1),
y AS (SELECT e.id, arg_max(r.r, (r.loaded_at, r.value)) AS r FROM e JOIN r ON r.patent = e.cited AND r.loaded_at <= e.loaded_at GROUP BY 1),
l AS (SELECT patent, arg_max(r, (loaded_at IS NOT NULL, loaded_at, value)) AS r FROM r GROUP BY 1)
SELECT e.citing, e.cited, e.loaded_at, x.r.c AS citing_country, x.r.a AS citing_assignee, x.r.n AS citing_nclass,
       y.r.c AS cited_country, y.r.a AS cited_assignee, y.r.n AS cited_nclass,
       x.r.c IS DISTINCT FROM p.r.c OR x.r.a IS DISTINCT FROM p.r.a OR x.r.n IS DISTINCT FROM p.r.n
       OR y.r.c IS DISTINCT FROM q.r.c OR y.r.a IS DISTINCT FROM q.r.a OR y.r.n IS DISTINCT FROM q.r.n AS revised
FROM e LEFT JOIN x ON x.id = e.id LEFT JOIN y ON y.id = e.id LEFT JOIN l p ON p.patent = e.citing LEFT JOIN l q ON q.patent = e.cited
"""
