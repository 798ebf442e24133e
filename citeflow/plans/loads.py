"""Load jobs: typed edge tables, incremental loads, patent upserts and load audits.

* ``load_citation_edges`` validates citation lines into a typed edge table
  and writes the rejected lines to a quarantine table.
* ``incremental_edge_load`` does the same run by run. Each run takes the
  lines loaded after the mark of the last committed run, writes its rows
  into a folder of its own and then commits its mark. A run stopped before
  its commit leaves a folder no reader sees; the restart writes a new one.
* ``upsert_patents`` merges lines into a table of current patent records,
  newest line wins. Each merge writes a new committed version, so a reader
  never sees a half-written table and a rerun on the same input changes
  nothing.
* ``recovered_citations`` reads rejected lines that are only badly written. An
  incremental run with ``REPAIRED_TABLES`` adds them to the edge table, each
  line once however often the run is repeated.
* ``file_load_audit`` and ``duplicate_loads`` describe what was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.functions import sql
from citeflow.functions.parse import loose_citation_parts, positive_id
from citeflow.operators.cleaning import citation_quarantine, citation_reason, patent_reason
from citeflow.operators.current import candidate_lines, newest_per_patent, typed_fields, RECORD_COLUMNS
from citeflow.operators.linked import valid_edges
from citeflow.plans import storage
from citeflow.sources.lines import LINE_SCHEMA

EDGE_COLUMNS = ["citing", "cited", "src_file", "loaded_at"]
MARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def typed_edges(lines: DataFrame) -> DataFrame:
    """Valid citation lines as ``(citing, cited, src_file, loaded_at)``, ids parsed."""
    return valid_edges(lines, ("src_file", "loaded_at"))


def load_citation_edges(lines: DataFrame, edges_path: str, quarantine_path: str) -> None:
    """Write the typed edge table and the quarantine of rejected lines."""
    typed_edges(lines).write.mode("errorifexists").parquet(edges_path)
    citation_quarantine(lines).write.mode("errorifexists").parquet(quarantine_path)


# Lines that are only badly written.

def _loose_ids(lines: DataFrame) -> DataFrame:
    """The rejected lines with ``citing`` and ``cited`` where two patent numbers can still be told from them."""
    parts = loose_citation_parts("value")
    ids = [F.when(F.size(parts) == 2, positive_id(F.get(parts, k))) for k in (0, 1)]
    found = citation_quarantine(lines).select("*", ids[0].alias("citing"), ids[1].alias("cited"))
    both = F.col("citing").isNotNull() & F.col("cited").isNotNull()
    return found.withColumn("recovered", both)


def recovered_citations(lines: DataFrame) -> DataFrame:
    """``(citing, cited, src_file, loaded_at, value)`` of rejected lines with exactly two patent numbers, repeats kept.

    Quotes, full-width digits, other separators and spaces are forgiven; a third part or a number out of range is not.
    """
    return _loose_ids(lines).where("recovered").select("citing", "cited", "src_file", "loaded_at", "value")


def unrecovered_lines(lines: DataFrame) -> DataFrame:
    """The rejected lines that :func:`recovered_citations` can't read either, with the reason."""
    return _loose_ids(lines).where("not recovered").select("src_file", "loaded_at", "value", "reason")


def edges_with_recovered(lines: DataFrame) -> DataFrame:
    return typed_edges(lines).unionByName(recovered_citations(lines).select(*EDGE_COLUMNS))


# Incremental edge loads. A run writes these tables; another set of them may be given.
EDGE_TABLES = {"edges": typed_edges, "quarantine": citation_quarantine}
REPAIRED_TABLES = {"edges": edges_with_recovered, "recovered": recovered_citations, "quarantine": unrecovered_lines}

def _runs(spark: SparkSession, root: str) -> list[dict]:
    return storage.committed(spark, f"{root}/_runs")


def committed_mark(spark: SparkSession, root: str):
    """The greatest ``loaded_at`` committed by earlier runs, or None."""
    marks = [r["mark"] for r in _runs(spark, root) if r.get("mark")]
    return max(marks) if marks else None


def edge_load_run(spark: SparkSession, lines: DataFrame, root: str, upto=None, stop_before_commit: bool = False,
                  tables=None) -> int:
    """One incremental run into the edge table under ``root``; returns rows appended.

    Takes lines with ``loaded_at`` after the committed mark (and at most
    ``upto`` when given, so lines with one load time stay in one run). With
    ``stop_before_commit`` the run writes its rows but not its commit, as a
    run killed at that point would. ``tables`` names what is written and how it
    is made from the lines, ``EDGE_TABLES`` or ``REPAIRED_TABLES``.
    """
    runs = _runs(spark, root)
    number = (max(r["run"] for r in runs) + 1) if runs else 1
    mark = committed_mark(spark, root)
    todo = lines
    if mark is not None:
        todo = todo.where(F.col("loaded_at") > F.lit(mark).cast("timestamp"))
    if upto is not None:
        todo = todo.where(F.col("loaded_at") <= F.lit(upto).cast("timestamp"))
    # The mark travels as text in the session time zone, never as a Python datetime.
    new_mark = todo.agg(F.date_format(F.max("loaded_at"), MARK_FORMAT)).first()[0]
    if new_mark is None:
        return 0
    todo = todo.where(F.col("loaded_at") <= F.lit(new_mark).cast("timestamp"))
    folder = storage.attempt_name(f"run={number:06d}")
    for part, rows in (tables or EDGE_TABLES).items():
        rows(todo).write.parquet(f"{root}/{part}/{folder}")
    if stop_before_commit:
        return -1
    appended = spark.read.parquet(f"{root}/edges/{folder}").count()
    storage.commit(spark, f"{root}/_runs", f"{number:06d}",
                   {"run": number, "mark": new_mark, "folder": folder, "rows": appended})
    return appended


def _committed_table(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    folders = [f"{root}/{part}/{r['folder']}" for r in _runs(spark, root)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


EDGE_SCHEMA = "citing bigint, cited bigint, src_file string, loaded_at timestamp"
RECOVERED_SCHEMA = "citing bigint, cited bigint, src_file string, loaded_at timestamp, value string"
QUARANTINE_SCHEMA = "src_file string, loaded_at timestamp, value string, reason string"


def committed_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edge table as committed runs left it."""
    return _committed_table(spark, root, "edges", EDGE_SCHEMA)


def committed_recovered(spark: SparkSession, root: str) -> DataFrame:
    """The citations that committed runs with ``REPAIRED_TABLES`` recovered."""
    return _committed_table(spark, root, "recovered", RECOVERED_SCHEMA)


def committed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _committed_table(spark, root, "quarantine", QUARANTINE_SCHEMA)


# Patent upserts.

# Patents whose numbers agree down to the million are stored together. Deliveries follow the numbers, so a merge
# meets few of these parts. A part has at most a million records, and a table at most 2,148 parts.
PART_WIDTH = 1_000_000


def _stored_columns(newest: DataFrame) -> DataFrame:
    return newest.select("patent", *typed_fields("value"), "loaded_at", "src_file", "value")


def merge_parts(lines: DataFrame, parts: dict[str, str], target: str) -> dict[str, str]:
    """Merge patent lines into the stored ``parts`` (part to folder under ``target``); returns the new parts.

    Only parts that a line falls into are read, and written anew into a folder
    of their own. All others stay where they are, and nothing is overwritten.
    """
    spark = lines.sparkSession
    part = F.floor(F.col("patent") / PART_WIDTH)
    lines = candidate_lines(lines)
    met = [str(r[0]) for r in lines.select(part).distinct().collect()]
    if not met:
        return parts
    incoming = newest_per_patent(lines)
    before = {p: parts[p] for p in met if p in parts}
    if before:
        incoming = incoming.unionByName(stored_patents(spark, before, target).select("patent", "loaded_at", "value", "src_file"))
    folder = storage.attempt_name("merge")
    rows = _stored_columns(newest_per_patent(incoming)).withColumn("part", part)
    rows.repartition("part").sortWithinPartitions("part", "patent").write.partitionBy("part").parquet(f"{target}/{folder}")
    return parts | {p: f"{folder}/part={p}" for p in met}


def stored_patents(spark: SparkSession, parts: dict[str, str], target: str) -> DataFrame:
    """The stored rows of ``parts``: records plus line text."""
    if not parts:
        return _stored_columns(newest_per_patent(candidate_lines(spark.createDataFrame([], LINE_SCHEMA))))
    return spark.read.parquet(*[f"{target}/{folder}" for folder in parts.values()])


def merge_patent_lines(spark: SparkSession, lines: DataFrame, target: str) -> int:
    """Merge patent lines into the current-record table at ``target``; returns the new version.

    Per patent the newest line wins: the latest ``loaded_at``, ties to the
    greater line text. The stored line text takes part in the comparison,
    so an older line arriving later never replaces a newer one, and merging
    the same lines twice leaves the records unchanged. A version lists the
    folders of its parts, most of them written by earlier ones, and is
    committed last.
    """
    last = storage.last_committed(spark, f"{target}/_versions") or {"version": 0, "parts": {}}
    number = last["version"] + 1
    parts = merge_parts(lines, last["parts"], target)
    storage.commit(spark, f"{target}/_versions", f"{number:06d}", {"version": number, "parts": parts})
    return number


def current_patents(spark: SparkSession, target: str) -> DataFrame:
    """The current patent records of the latest committed version."""
    last = storage.last_committed(spark, f"{target}/_versions")
    if last is None:
        raise FileNotFoundError(f"no committed version under {target}")
    return stored_patents(spark, last["parts"], target).select(*RECORD_COLUMNS)


# Audits.

def _tagged(cite_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    cites = cite_lines.select(F.lit("cite_lines").alias("source"), "src_file", "loaded_at", "value",
                              citation_reason("value").isNotNull().alias("rejected"))
    pats = patent_lines.select(F.lit("patent_lines").alias("source"), "src_file", "loaded_at", "value",
                               (F.coalesce(patent_reason("value"), F.lit("")) == "bad_patent").alias("rejected"))
    return cites.unionByName(pats)


def file_load_audit(cite_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Per source table and delivered file: lines, rejects, exact repeats and load time range.

    Identical rows are collapsed first, so repeats are counted in the same
    aggregation that counts lines.
    """
    same = (
        _tagged(cite_lines, patent_lines)
        .groupBy("source", "src_file", "loaded_at", "value", "rejected")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return same.groupBy("source", "src_file").agg(
        F.sum("c").alias("n_lines"),
        F.sum(F.when(F.col("rejected"), F.col("c")).otherwise(0)).alias("n_rejected"),
        F.sum(F.col("c") - 1).alias("n_repeats"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def duplicate_loads(cite_lines: DataFrame, patent_lines: DataFrame) -> DataFrame:
    """Rows ingested more than once: equal file (NULL equals NULL), load time and text."""
    both = (
        cite_lines.select(F.lit("cite_lines").alias("source"), "src_file", "loaded_at", "value")
        .unionByName(patent_lines.select(F.lit("patent_lines").alias("source"), "src_file", "loaded_at", "value"))
    )
    return (
        both.groupBy("source", "src_file", "loaded_at", "value")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") > 1)
    )


# Reference statements.
_REASON_CITE = f"""CASE WHEN coalesce({sql.int32(sql.CITING)} > 0, false) = false THEN 'bad_citing'
     WHEN coalesce({sql.int32(sql.CITED)} > 0, false) = false THEN 'bad_cited' END"""
_BAD_PATENT = f"({sql.int32(sql.patent_field(0))} IS NULL)"

LOAD_CITATION_EDGES_SQL = f"""
SELECT CAST({sql.int32(sql.CITING)} AS BIGINT) AS citing, CAST({sql.int32(sql.CITED)} AS BIGINT) AS cited,
       src_file, loaded_at
FROM cite_lines WHERE {sql.int32(sql.CITING)} > 0 AND {sql.int32(sql.CITED)} > 0
"""

_WHITE = "\\t\\n\\x0b\\f\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

REPAIR_CITATIONS_SQL = f"""
SELECT CAST({sql.int32('parts[1]')} AS BIGINT) AS citing, CAST({sql.int32('parts[2]')} AS BIGINT) AS cited, src_file, loaded_at, value
FROM (SELECT *, list_filter(regexp_split_to_array(translate(value, '０１２３４５６７８９"', '0123456789'), '[,;{_WHITE}]+'), lambda x: x <> '') AS parts
      FROM cite_lines WHERE ({_REASON_CITE}) IS NOT NULL)
WHERE len(parts) = 2 AND {sql.int32('parts[1]')} > 0 AND {sql.int32('parts[2]')} > 0
"""

FILE_LOAD_AUDIT_SQL = f"""
SELECT source, src_file, count(*) AS n_lines, sum(CASE WHEN rejected THEN 1 ELSE 0 END)::BIGINT AS n_rejected,
       count(*) - count(DISTINCT (src_file, loaded_at, value)) AS n_repeats,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM (SELECT 'cite_lines' AS source, src_file, loaded_at, value, ({_REASON_CITE}) IS NOT NULL AS rejected FROM cite_lines
      UNION ALL
      SELECT 'patent_lines', src_file, loaded_at, value, {_BAD_PATENT} FROM patent_lines)
GROUP BY source, src_file
"""

DUPLICATE_LOADS_SQL = """
SELECT source, src_file, loaded_at, value, count(*) AS n_copies
FROM (SELECT 'cite_lines' AS source, src_file, loaded_at, value FROM cite_lines
      UNION ALL SELECT 'patent_lines', src_file, loaded_at, value FROM patent_lines)
GROUP BY source, src_file, loaded_at, value HAVING count(*) > 1
"""
