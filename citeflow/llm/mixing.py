"""Sample documents so that sources, languages and topics get given shares of the tokens.

Iterative proportional fitting: tokens are counted in cells of equal source, language and topic, and
each cell's weight is scaled to the target shares of one margin after another until nothing moves.
A document stays with a probability in proportion to its cell's weight, as far as that leaves most of
the corpus. All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeflow.functions.joins import bounded_broadcast
from citeflow.llm.batches import documents
from citeflow.session import materialize

MARGINS = ("source", "lang", "topic")
# No value of a margin gets more than this share of the tokens; the others keep their proportions.
MAX_SHARES = {"source": 0.25, "lang": 0.6, "topic": 0.98}
# These shares are not worth more than a quarter of the tokens: a few rare texts can't stand for a whole corpus.
LEAST_KEPT = 0.75
# Raking ends when this many cycles move less than this share of all tokens in any cell.
CYCLES = 8
TOLERANCE = 1e-4
# Up to this many cells are raked by a single task.
ONE_TASK = 100_000


def text_topic(text: Column) -> Column:
    """What a text is about as far as its form tells: tables, figures or prose."""
    return F.when(text.contains(" | "), "tables").when(F.regexp_count(text, F.lit("[0-9]")) * 20 > F.length(text), "figures").otherwise("prose")


def target_shares(cells: DataFrame, margin: str, most: float) -> Column:
    """The target share of each value of ``margin``, from its tokens ``of_value`` and all tokens ``of_all``.

    Shares are in proportion to the tokens, but at most ``most`` (or equal, if there are too few values).
    """
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("n")).where("n > 0")
    values, total = sums.agg(F.count(F.lit(1)), F.sum("n")).first()
    most = max(most, 1 / max(1, values))
    held, factor = 0.0, 1.0
    # Fewer than 1 / most values can be over the limit.
    for k, row in enumerate(sums.orderBy(F.desc("n")).limit(int(1 / most) + 1).collect()):
        share = row["n"] / total
        if share * factor <= most or 1 - held - share <= 1e-12:
            break
        held += share
        factor = (1 - (k + 1) * most) / (1 - held)
    return F.least(F.lit(most), F.col("of_value") / F.col("of_all") * factor)


def given_shares(cells: DataFrame, margin: str, shares: dict[str | None, float]) -> Column:
    """The target share of each value of ``margin`` where some are given; the others divide the rest in proportion.

    What is given to values without tokens goes to all the others.
    """
    if min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError(f"shares of {margin} must be 0 or more and add up to 1 at most")
    value, rest = F.col(margin), max(0.0, 1 - sum(shares.values()))
    named = value.isin([v for v in shares if v is not None]) | (value.isNull() if None in shares else F.lit(False))
    sums = cells.groupBy(margin).agg(F.sum("tokens").alias("n")).where("n > 0").withColumn("named", F.coalesce(named, F.lit(False)))
    # At most one row for each value that is given.
    held = {r[0]: r["n"] for r in sums.where("named").collect()}
    others = sums.where("not named").agg(F.sum("n")).first()[0] or 0
    whole = sum(shares[v] for v in held) + (rest if others else 0)
    if not held and not others:
        return F.lit(0.0)
    if not whole:
        raise ValueError(f"no text has a {margin} with a share")
    target = F.col("of_value") / F.lit(float(max(1, others))) * rest / whole
    for v, share in shares.items():
        target = F.when(value.eqNullSafe(F.lit(v)), F.lit(share / whole)).otherwise(target)
    return target


def rake(cells: DataFrame, max_shares: dict[str, float], shares: dict[str, dict[str | None, float]] | None = None, tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` (``source, lang, topic, tokens``) with the ``weight`` that brings every margin to its target.

    ``shares`` gives targets by margin and value; a margin without any is held under its share in ``max_shares``.
    If the targets contradict each other, the last margin is exact and the others are as near as
    raking gets. A cell without tokens weighs 1.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumns({"weight": F.lit(1.0), "of_all": F.lit(float(total))})
    for m in MARGINS:
        target = given_shares(cells, m, shares[m]) if shares and m in shares else target_shares(cells, m, max_shares[m])
        cells = cells.withColumn("of_value", F.sum("tokens").over(Window.partitionBy(m))).withColumn(f"target_{m}", target).drop("of_value")
    cells = materialize(cells, "mixture_cells")
    small = cells.count() <= ONE_TASK
    while total:
        # In one task the sums need no shuffle; the weights are the same either way.
        moved = (cells.coalesce(1) if small else cells).withColumn("before", F.col("weight"))
        for m in MARGINS * CYCLES:
            now = F.sum(F.col("tokens") * F.col("weight")).over(Window.partitionBy(m))
            scaled = F.col("weight") * F.col(f"target_{m}") * F.col("of_all") / now
            moved = moved.withColumn("weight", F.when(now > 0, scaled).when(F.col("tokens") > 0, F.col("weight")).otherwise(1.0))
        moved = materialize(moved, "mixture_cells")
        change = moved.agg(F.max(F.abs(F.col("weight") - F.col("before")) * F.col("tokens")) / total).first()[0]
        cells = moved.drop("before")
        if change < tolerance:
            break
    return cells.select(*MARGINS, "tokens", "weight")


def whole_weight(cells: DataFrame, least_kept: float) -> float:
    """The weight from which on cells are kept whole, the others being kept in proportion to theirs.

    It is the greatest weight of a cell, or less if that would keep less than ``least_kept`` of the tokens.
    """
    cells = cells.where("tokens > 0")
    weight, total = cells.agg(F.max("weight"), F.sum("tokens")).first()
    while total:
        # The kept tokens are concave in 1 / weight, so each step comes nearer and none goes too far.
        is_whole = F.col("weight") >= weight
        whole, rest = cells.agg(F.sum(F.when(is_whole, F.col("tokens")).otherwise(0)), F.sum(F.when(is_whole, 0.0).otherwise(F.col("tokens") * F.col("weight")))).first()
        if whole + rest / weight >= (least_kept - TOLERANCE) * total:
            return weight
        weight = rest / (least_kept * total - whole)
    return 1.0


def mixture(docs: DataFrame, max_shares: dict[str, float] | None = None, shares: dict[str, dict[str | None, float]] | None = None,
            topic=text_topic, seed: int = 42) -> DataFrame:
    """``(doc, source, lang, topic, tokens, weight, probability, kept)`` for every row, ``doc`` holding its columns.

    Tokens are words between white space. A null source or language is a value of its own, and a null
    text is an empty one. The cell of greatest weight is kept whole and the others in proportion, so
    the expected shares are those that were raked. ``shares`` are the wanted token shares, such as
    ``{"source": {"web": 0.4, "books": 0.3}}``: other sources divide the rest in proportion, and margins that are
    not named keep their proportions. A ``topic`` column of ``docs`` is used if there is one, else ``topic`` of the
    text. ``shares`` and ``max_shares`` that are given are reached like this whatever it costs. The usual ones leave ``LEAST_KEPT`` of the tokens: if one value dominates, more
    cells are kept whole, and the sample has the raked shares when each text counts ``weight / probability``
    times. Whether a row stays depends on its ``doc_id``, text and ``seed`` only: repeated rows stay or go
    together. Texts without tokens have their cell's probability.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["source"].alias("source"), docs["lang"].alias("lang"),
                       (docs["topic"].cast("string") if "topic" in docs.columns else topic(text)).alias("topic"), F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"))
    cells = rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens"))
    limits = max_shares or (dict.fromkeys(MARGINS, 1.0) if shares else MAX_SHARES)
    cells = rake(materialize(cells, "mixture_counts"), limits, shares)
    whole = whole_weight(cells, 0.0 if max_shares or shares else LEAST_KEPT)
    cells = materialize(cells.select(*[F.col(m).alias(f"of_{m}") for m in MARGINS], "weight",
                                     F.least(F.lit(1.0), F.col("weight") / whole).alias("probability")), "mixture_weights")
    same = reduce(lambda a, b: a & b, [rows[m].eqNullSafe(cells[f"of_{m}"]) for m in MARGINS])
    draw = F.pmod(F.xxhash64("doc.doc_id", "doc.text", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    rows = rows.join(bounded_broadcast(cells), same)
    return rows.select("doc", *MARGINS, "tokens", "weight", "probability", (draw < F.col("probability")).alias("kept"))


def sample_mixture(docs: DataFrame, max_shares: dict[str, float] | None = None, shares: dict[str, dict[str | None, float]] | None = None,
                   weight_col: str | None = None) -> DataFrame:
    """The rows of ``docs`` that the mixture keeps, columns unchanged.

    ``weight_col`` names a column to add: how often each text must count for the sample to have the raked shares.
    """
    kept = mixture(docs, max_shares, shares).where("kept")
    extra = [(F.col("weight") / F.col("probability")).alias(weight_col)] if weight_col else []
    return kept.select("doc.*", *extra)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Each document's cell, weight and sampling probability, and whether it is in the sample."""
    return mixture(documents(spark, root)).select("doc.doc_id", *MARGINS, "tokens", "weight", "probability", "kept")
