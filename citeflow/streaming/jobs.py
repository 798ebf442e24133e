"""Structured Streaming versions of the counting, index, quarantine and upsert jobs.

Lines arrive as files in a landing folder (``read_line_stream``). Every job
keeps its progress in a checkpoint folder, and every output is written per
micro-batch into a new folder and then committed under the batch id
(``citeflow.plans.storage``). Spark re-runs an unfinished batch after a
restart with the same rows; readers take one committed attempt per batch id,
so each batch lands exactly once: no row is lost or counted twice across
stops, and no earlier output is overwritten.

Counts are held in Spark's state store and published in update mode: each
batch writes the new totals of the keys it touched, and the current table is
the newest row per key (``latest_per_key``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeflow.functions.lists import sorted_joined
from citeflow.functions.parse import field, int32, patent_field_array
from citeflow.operators.citations import ranked_rows
from citeflow.operators.cleaning import citation_quarantine, valid_citations, with_valid_citing
from citeflow.operators.current import RECORD_COLUMNS, candidate_lines, newest_per_patent
from citeflow.plans import storage
from citeflow.plans.loads import merge_parts, stored_patents, typed_edges
from citeflow.sources.lines import LINE_SCHEMA, citation_columns, patent_columns


def read_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Line files arriving in ``landing``, oldest file first, ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _write_epoch(df: DataFrame, out: str, epoch: int) -> None:
    """Write one batch's output into a fresh folder, then commit it under the batch id."""
    spark = df.sparkSession
    folder = f"{out}/data/{storage.attempt_name(f'batch={epoch:08d}')}"
    df.write.parquet(folder)
    storage.commit(spark, f"{out}/_commits", f"{epoch:08d}", {"epoch": epoch, "folder": folder})


def _epochs(spark: SparkSession, out: str, before: int | None = None) -> list[dict]:
    """Committed batches of ``out`` in batch order (only those before ``before`` if given)."""
    done = storage.committed(spark, f"{out}/_commits")
    return [c for c in done if before is None or c["epoch"] < before]


def _run(writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _read_epochs(spark: SparkSession, out: str, schema: str, before: int | None = None) -> DataFrame | None:
    """The rows of all committed batches, read in one call; ``_batch`` is taken from the folder's name."""
    done = _epochs(spark, out, before)
    if not done:
        return None
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch(?:=|%3D)(\d+)-[0-9a-f]+/[^/]*$", 1).cast("long")
    return spark.read.schema(schema).parquet(*[c["folder"] for c in done]).withColumn("_batch", batch)


def latest_per_key(spark: SparkSession, out: str, keys: list[str], schema: str) -> DataFrame:
    """The newest published row of every key: the one from the highest batch id."""
    rows = _read_epochs(spark, out, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    cols = [c.split()[0] for c in schema.split(",")]
    value_cols = [c for c in cols if c not in keys]
    best = F.max(F.struct("_batch", *value_cols)).alias("_b")
    return rows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in value_cols])


def _published(spark: SparkSession, out: str, schema: str) -> DataFrame:
    rows = _read_epochs(spark, out, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.drop("_batch")


def _last_output(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    last = storage.last_committed(spark, f"{out}/_commits", None if before is None else f"{before:08d}")
    return spark.read.parquet(last["folder"]) if last else None


# Counts.

TIMES_CITED_SCHEMA = "cited string, n_citations bigint"
COUNT_BY_YEAR_SCHEMA = "grant_year int, n_patents bigint"


def stream_times_cited(lines: DataFrame, checkpoint: str, out: str, until_done: bool = True) -> StreamingQuery:
    """Valid citation lines counted per cited text; new totals published after each batch."""
    counts = valid_citations(citation_columns(lines)).groupBy("cited").agg(F.count(F.lit(1)).alias("n_citations"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, e: _write_epoch(df, out, e))
    return _run(writer, checkpoint, until_done)


def times_cited_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["cited"], TIMES_CITED_SCHEMA)


def stream_count_by_year(lines: DataFrame, checkpoint: str, out: str, until_done: bool = True) -> StreamingQuery:
    """Patent lines with an integer number and a year > 0, counted per grant year."""
    pats = patent_columns(lines)
    kept = pats.where(int32("patent").isNotNull()).select(int32("grant_year").alias("grant_year")).where(
        F.col("grant_year") > 0
    )
    counts = kept.groupBy("grant_year").agg(F.count(F.lit(1)).alias("n_patents"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, e: _write_epoch(df, out, e))
    return _run(writer, checkpoint, until_done)


def count_by_year_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["grant_year"], COUNT_BY_YEAR_SCHEMA)


# Top cited.

TOP_SCHEMA = "rank int, cited string, n_citations bigint"


def _top_batch(spark: SparkSession, updates: DataFrame, out: str, epoch: int, k: int) -> None:
    # Counts only grow, so the new top k lies within the old top k plus the
    # keys this batch touched; nothing else needs to be looked at.
    prev = _last_output(spark, out, before=epoch)
    pool = updates.select("cited", "n_citations")
    if prev is not None:
        pool = prev.select("cited", "n_citations").unionByName(pool).groupBy("cited").agg(F.max("n_citations").alias("n_citations"))
    top = pool.orderBy(F.desc("n_citations"), F.asc("cited")).limit(k)
    _write_epoch(ranked_rows(top, ["n_citations", "cited"], [True, False]), out, epoch)


def stream_top_cited(lines: DataFrame, checkpoint: str, out: str, k: int = 10, until_done: bool = True) -> StreamingQuery:
    """The ``k`` most cited texts, republished after each batch."""
    spark = lines.sparkSession
    counts = valid_citations(citation_columns(lines)).groupBy("cited").agg(F.count(F.lit(1)).alias("n_citations"))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, e: _top_batch(spark, df, out, e, k))
    return _run(writer, checkpoint, until_done)


def top_cited_table(spark: SparkSession, out: str) -> DataFrame:
    last = _last_output(spark, out)
    if last is None:
        return spark.createDataFrame([], TOP_SCHEMA)
    return last.select("rank", "cited", "n_citations")


# Inverted index.

INDEX_ROWS_SCHEMA = "cited string, citing string"


def stream_cited_by(lines: DataFrame, checkpoint: str, out: str, until_done: bool = True) -> StreamingQuery:
    """Appends the ``(cited, citing)`` rows of lines with a valid citing text, batch by batch."""
    rows = with_valid_citing(citation_columns(lines)).select("cited", "citing")
    writer = rows.writeStream.foreachBatch(lambda df, e: _write_epoch(df, out, e))
    return _run(writer, checkpoint, until_done)


def cited_by_table(spark: SparkSession, out: str) -> DataFrame:
    """The inverted index over every row published so far."""
    return sorted_joined(_published(spark, out, INDEX_ROWS_SCHEMA), "cited", "citing", "citing_patents")


# Quarantine.

EDGE_SCHEMA = "citing bigint, cited bigint, src_file string, loaded_at timestamp"
QUARANTINE_SCHEMA = "src_file string, loaded_at timestamp, value string, reason string"


def _route(df: DataFrame, edges_out: str, quarantine_out: str, epoch: int) -> None:
    df.persist()
    _write_epoch(typed_edges(df), edges_out, epoch)
    _write_epoch(citation_quarantine(df), quarantine_out, epoch)
    df.unpersist()


def stream_citation_quarantine(lines: DataFrame, checkpoint: str, edges_out: str, quarantine_out: str,
                               until_done: bool = True) -> StreamingQuery:
    """Every arriving line to exactly one of the typed edge table and the quarantine."""
    writer = lines.writeStream.foreachBatch(lambda df, e: _route(df, edges_out, quarantine_out, e))
    return _run(writer, checkpoint, until_done)


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    return _published(spark, out, QUARANTINE_SCHEMA)


def edge_table(spark: SparkSession, out: str) -> DataFrame:
    return _published(spark, out, EDGE_SCHEMA)


# Patent upsert.

def _upsert_batch(spark: SparkSession, batch: DataFrame, target: str, epoch: int) -> None:
    # Merge into the version left by the batch before this one, so a replayed
    # batch recomputes the same version instead of merging twice.
    last = storage.last_committed(spark, f"{target}/_commits", before=f"{epoch:08d}")
    parts = merge_parts(batch, last["parts"] if last else {}, target)
    storage.commit(spark, f"{target}/_commits", f"{epoch:08d}", {"epoch": epoch, "parts": parts})


def stream_patent_upsert(lines: DataFrame, checkpoint: str, target: str, until_done: bool = True) -> StreamingQuery:
    """Each batch of patent lines merged into the current-record table, newest line wins."""
    spark = lines.sparkSession
    writer = lines.writeStream.foreachBatch(lambda df, e: _upsert_batch(spark, df, target, e))
    return _run(writer, checkpoint, until_done)


def upserted_table(spark: SparkSession, target: str) -> DataFrame:
    last = storage.last_committed(spark, f"{target}/_commits")
    if last is None:
        raise FileNotFoundError(f"no committed batch under {target}")
    return stored_patents(spark, last["parts"], target).select(*RECORD_COLUMNS)


# Weekly grant counts by event time.

WEEK_DAYS = 7
CLOSE_AFTER_DAYS = 35
WEEK_COUNT_SCHEMA = "week_start date, n_on_time bigint"
LATE_SCHEMA = "week_start date, src_file string, loaded_at timestamp, value string"


def weekly_rows(lines: DataFrame) -> DataFrame:
    """Patent lines with a number > 0 and an integer grant day, with their week and lateness.

    ``week_start`` is the Monday on or before the grant date; a line is late
    when it was loaded 35 days or more after its week started.
    """
    f = patent_field_array("value")
    day = int32(field(f, 2))
    grant = F.date_add(F.lit("1960-01-01").cast("date"), day)
    week = F.date_trunc("week", grant).cast("date")
    close = F.to_timestamp(F.date_add(week, CLOSE_AFTER_DAYS))
    return (
        lines.where((int32(field(f, 0)) > 0) & day.isNotNull())
        .select(week.alias("week_start"), "src_file", "loaded_at", "value",
                (F.col("loaded_at") >= close).alias("late"))
    )


def _route_weeks(df: DataFrame, counts_out: str, late_out: str, epoch: int) -> None:
    rows = weekly_rows(df)
    on_time = rows.where(~F.coalesce("late", F.lit(False))).groupBy("week_start").agg(F.count(F.lit(1)).alias("n_on_time"))
    _write_epoch(on_time, counts_out, epoch)
    _write_epoch(rows.where("late").select("week_start", "src_file", "loaded_at", "value"), late_out, epoch)


def stream_weekly_grant_counts(lines: DataFrame, checkpoint: str, counts_out: str, late_out: str,
                               until_done: bool = True) -> StreamingQuery:
    """Each batch's on-time lines counted per grant week, and its late lines written to a side table.

    A week closes 35 days after it starts: any line loaded later is late,
    in whatever order lines arrive. That depends on the line alone, so the
    stream holds no state and drops nothing.
    """
    writer = lines.writeStream.foreachBatch(lambda df, e: _route_weeks(df, counts_out, late_out, e))
    return _run(writer, checkpoint, until_done)


def weekly_table(spark: SparkSession, counts_out: str, late_out: str) -> DataFrame:
    """``(week_start, n_on_time, n_late)`` summed over all batches published so far."""
    zero = F.lit(0).cast("bigint")
    on_time = _published(spark, counts_out, WEEK_COUNT_SCHEMA).select("week_start", "n_on_time", zero.alias("n_late"))
    late = _published(spark, late_out, LATE_SCHEMA).groupBy("week_start").agg(F.count(F.lit(1)).alias("n_late"))
    both = on_time.unionByName(late.select("week_start", zero.alias("n_on_time"), "n_late"))
    return both.groupBy("week_start").agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late"))


# Patents per assignee, corrections included.

ASSIGNEE_CHANGE_SCHEMA = "assignee bigint, change bigint"
OWNER_SCHEMA = "patent bigint, loaded_at timestamp, value string, assignee bigint"


def _owner_batch(spark: SparkSession, batch: DataFrame, out: str, epoch: int) -> None:
    # Everything is worked out from the batches before this one, so a replayed batch makes the same changes.
    assignee = int32(field(patent_field_array("value"), 6)).cast("bigint").alias("assignee")
    told = newest_per_patent(candidate_lines(batch)).select("patent", "loaded_at", "value", assignee)
    before = _read_epochs(spark, f"{out}/owners", OWNER_SCHEMA, epoch)
    before = spark.createDataFrame([], OWNER_SCHEMA) if before is None else before
    # Lines take little room in files and much in memory, so Spark must not send them all to every machine.
    before = before.join(told.select("patent").hint("merge"), "patent", "left_semi")
    before = before.groupBy("patent").agg(F.max(F.struct("loaded_at", "value", "assignee")).alias("before"))
    newer = F.col("before").isNull() | (F.struct("loaded_at", "value") > F.struct("before.loaded_at", "before.value"))
    told = told.join(before.hint("merge"), "patent", "left").where(newer).persist()
    _write_epoch(told.drop("before"), f"{out}/owners", epoch)
    taken = told.select(F.col("before.assignee").alias("assignee"), F.lit(-1).cast("bigint").alias("change"))
    changes = taken.unionByName(told.select("assignee", F.lit(1).cast("bigint").alias("change"))).where("assignee is not null")
    _write_epoch(changes.groupBy("assignee").agg(F.sum("change").alias("change")).where("change <> 0"), out, epoch)
    told.unpersist()


def stream_assignee_patent_counts(lines: DataFrame, checkpoint: str, out: str, until_done: bool = True) -> StreamingQuery:
    """How each batch of patent lines changes the number of patents per assignee.

    A table keeps the lines that were a patent's current one. A corrected line that names another assignee moves the
    patent, so counts can fall; older and repeated lines change nothing.
    """
    spark = lines.sparkSession
    writer = lines.writeStream.foreachBatch(lambda df, e: _owner_batch(spark, df, out, e))
    return _run(writer, checkpoint, until_done)


def assignee_count_table(spark: SparkSession, out: str) -> DataFrame:
    """``(assignee, n_patents)`` after all batches published so far, without assignees that have lost all patents."""
    changes = _published(spark, out, ASSIGNEE_CHANGE_SCHEMA)
    return changes.groupBy("assignee").agg(F.sum("change").alias("n_patents")).where("n_patents > 0")


# Citations whose patents have both arrived.

KNOWN_SCHEMA = "patent bigint, known_from timestamp"
COMPLETE_SCHEMA = "citing bigint, cited bigint, loaded_at timestamp, complete_at timestamp"
WAITING_SCHEMA = "citing bigint, cited bigint, loaded_at timestamp"


def _with_known_times(open_: DataFrame, known: DataFrame) -> DataFrame:
    """``open_`` with the times from which its two patents are known.

    Known patents take little room in files and much in memory, so Spark must not send them all to every machine.
    """
    for end in ("citing", "cited"):
        of_end = known.select(F.col("patent").alias(end), F.col("known_from").alias(f"{end}_known"))
        open_ = open_.join(of_end.hint("merge"), end, "left")
    return open_


def _complete_batch(spark: SparkSession, batch: DataFrame, out: str, epoch: int) -> None:
    # Everything is worked out from the batches before this one, so a replayed batch hands on the same citations.
    batch.persist()
    told = candidate_lines(batch.where("is_patent")).groupBy("patent").agg(F.min("loaded_at").alias("known_from"))
    before = _read_epochs(spark, f"{out}/known", KNOWN_SCHEMA, epoch)
    _write_epoch(told if before is None else told.join(before.hint("merge"), "patent", "left_anti"), f"{out}/known", epoch)
    known = _read_epochs(spark, f"{out}/known", KNOWN_SCHEMA, epoch + 1)
    open_ = typed_edges(batch.where("not is_patent")).select("citing", "cited", "loaded_at")
    waiting = _last_output(spark, f"{out}/waiting", epoch)
    if waiting is not None:
        open_ = open_.unionByName(waiting)
    open_ = _with_known_times(open_, known).persist()
    complete = F.col("citing_known").isNotNull() & F.col("cited_known").isNotNull()
    done = open_.where(complete).select("citing", "cited", "loaded_at", F.greatest("loaded_at", "citing_known", "cited_known").alias("complete_at"))
    _write_epoch(done, f"{out}/complete", epoch)
    _write_epoch(open_.where(~complete).select("citing", "cited", "loaded_at"), f"{out}/waiting", epoch)
    open_.unpersist()
    batch.unpersist()


def stream_complete_citations(cite_lines: DataFrame, patent_lines: DataFrame, checkpoint: str, out: str, until_done: bool = True) -> StreamingQuery:
    """Hands on each citation in the batch in which the last of it and its two patents arrives.

    Either stream may run ahead. Each batch keeps a table of the citations that still wait, for however long, and
    adds to one of the patents known so far; both are ordinary tables, so a patent that very many citations wait for
    is no load on a single state store.
    """
    spark = cite_lines.sparkSession
    lines = cite_lines.withColumn("is_patent", F.lit(False)).unionByName(patent_lines.withColumn("is_patent", F.lit(True)))
    writer = lines.writeStream.foreachBatch(lambda df, e: _complete_batch(spark, df, out, e))
    return _run(writer, checkpoint, until_done)


def complete_citation_table(spark: SparkSession, out: str) -> DataFrame:
    """``(citing, cited, loaded_at, complete_at)`` of every citation handed on so far."""
    return _published(spark, f"{out}/complete", COMPLETE_SCHEMA)


def waiting_citation_table(spark: SparkSession, out: str) -> DataFrame:
    """``(citing, cited, loaded_at)`` of the citations that still wait for a patent."""
    last = _last_output(spark, f"{out}/waiting")
    return spark.createDataFrame([], WAITING_SCHEMA) if last is None else last


# Reference statements for the final state of each stream, over the whole tables.
def _reference_statements() -> dict[str, str]:
    from citeflow.functions import sql
    from citeflow.operators import citations as C
    from citeflow.operators import cleaning as K
    from citeflow.operators import current as R
    from citeflow.operators import patents as P

    day = sql.int32(sql.patent_field(2))
    weekly = f"""
SELECT week_start, sum(CASE WHEN late THEN 0 ELSE 1 END)::BIGINT AS n_on_time,
       sum(CASE WHEN late THEN 1 ELSE 0 END)::BIGINT AS n_late
FROM (SELECT CAST(date_trunc('week', DATE '1960-01-01' + {day}) AS DATE) AS week_start,
             loaded_at >= CAST(date_trunc('week', DATE '1960-01-01' + {day}) AS DATE) + INTERVAL 35 DAY AS late
      FROM patent_lines
      WHERE {sql.int32(sql.patent_field(0))} > 0 AND {day} IS NOT NULL)
GROUP BY week_start
"""
    owners = f"SELECT assignee, count(*) AS n_patents FROM ({sql.PATENT_ATTRIBUTES}) WHERE assignee IS NOT NULL GROUP BY 1"
    number = sql.int32(sql.patent_field(0))
    citing, cited = sql.int32(sql.CITING), sql.int32(sql.CITED)
    complete = f"""
WITH k AS (SELECT CAST({number} AS BIGINT) AS patent, min(loaded_at) AS known_from FROM patent_lines WHERE {number} > 0 GROUP BY 1),
e AS (SELECT CAST({citing} AS BIGINT) AS citing, CAST({cited} AS BIGINT) AS cited, loaded_at FROM cite_lines WHERE {citing} > 0 AND {cited} > 0)
SELECT e.citing, e.cited, e.loaded_at, greatest(e.loaded_at, x.known_from, y.known_from) AS complete_at
FROM e JOIN k x ON x.patent = e.citing JOIN k y ON y.patent = e.cited
"""
    return {
        "stream_assignee_patent_counts": owners,
        "stream_complete_citations": complete,
        "stream_times_cited": C.TIMES_CITED_SQL,
        "stream_cited_by": C.CITED_BY_SQL,
        "stream_count_by_year": P.COUNT_BY_YEAR_SQL,
        "stream_citation_quarantine": K.CITATION_QUARANTINE_SQL,
        "stream_patent_upsert": R.UPSERT_PATENTS_SQL,
        "stream_top_cited": C.TOP_CITED_PATENTS_SQL,
        "stream_weekly_grant_counts": weekly,
    }


STREAM_REFERENCE_SQL = _reference_statements()
