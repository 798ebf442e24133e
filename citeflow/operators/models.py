"""Models over the citation graph and patent attributes, each checked on held-out data.

* ``times_cited_forecast``: a Poisson regression (Spark ML) of the citations
  a patent receives within five grant years, from what is known at grant.
* ``category_from_citations``: the technology category of patents without a
  known class, by vote of the categories of the patents they cite and are
  cited by.
* ``citation_link_prediction``: for patents of the newest grant year, the
  patents they are likely to cite, ranked from what earlier years show:
  what patents of the same class cite most, and what the same assignee's
  patents get cited for.

Every step is a join or aggregation over aggregated tables; per-group
rankings use two-stage top-k so no task ranks a whole hot group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.joins import bounded_broadcast
from citeflow.operators.linked import category_of
from citeflow.session import materialize

FORECAST_YEARS = 5


def _top_k(df: DataFrame, group: str, order: list, k: int, buckets: int = 32, item: str = "candidate") -> DataFrame:
    """Top ``k`` rows per ``group``, ranked first within hash buckets of ``item``."""
    local = Window.partitionBy(group, "_b").orderBy(*order)
    final = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn("_b", F.pmod(F.xxhash64(item), F.lit(buckets)))
        .withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
        .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
        .drop("_b", "_r")
    )


def _held_out(col: str, share: float = 0.2) -> F.Column:
    return F.pmod(F.xxhash64(F.lit("held-out"), F.col(col)), F.lit(1000)) < F.lit(int(share * 1000))


def real_years(df: DataFrame, year: str, weight: str | None = None) -> tuple[int, int]:
    """The first and last year of ``df``, years with under a thousandth of all rows at either end left out.

    Recorded years are sometimes off by one, and a few such rows must not
    pass for a year of data.
    """
    rows = df.where(F.col(year).isNotNull()).groupBy(F.col(year).alias("y")).agg(F.sum(weight or F.lit(1)).alias("n"))
    total = rows.agg(F.sum("n")).first()[0] or 0
    found = rows.where(F.col("n") * 1000 >= total).agg(F.min("y"), F.max("y")).first()
    return (0, 0) if found[0] is None else (found[0], found[1])


# Forecast of citations within five years.

def forecast_frame(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """One row per patent with a grant year: features known at grant and the five-year target.

    ``target`` counts valid citations from patents granted 0..5 years later;
    it is NULL unless citing patents cover all of the patent's five years.
    """
    years = attrs.where(F.col("year").isNotNull())
    citing_year = years.select(F.col("patent").alias("citing"), F.col("year").alias("citing_year"))
    per_year = materialize(edges.join(citing_year, "citing").groupBy("cited", "citing_year").agg(F.count(F.lit(1)).alias("m")), "citations_by_year")
    first, last = real_years(per_year, "citing_year", "m")
    target = (
        per_year.join(years.select(F.col("patent").alias("cited"), F.col("year").alias("y")), "cited")
        .where((F.col("citing_year") >= F.col("y")) & (F.col("citing_year") <= F.col("y") + FORECAST_YEARS))
        .groupBy(F.col("cited").alias("patent")).agg(F.sum("m").alias("n"))
    )
    made = edges.groupBy(F.col("citing").alias("patent")).agg(F.count(F.lit(1)).alias("n_refs"))
    base = years.join(target, "patent", "left").join(made, "patent", "left")
    complete = F.col("year").between(F.lit(first), F.lit(last - FORECAST_YEARS))
    return base.select(
        "patent", F.col("year").alias("grant_year"),
        F.coalesce(F.when((F.col("cat") >= 1) & (F.col("cat") <= 6), F.col("cat")), F.lit(0)).alias("cat_f"),
        F.coalesce(F.when(F.col("country") == "US", 1), F.lit(0)).alias("us"),
        F.log1p(F.coalesce(F.when(F.col("claims") >= 0, F.col("claims")), F.lit(0))).alias("log_claims"),
        F.log1p(F.coalesce("n_refs", F.lit(0))).alias("log_refs"),
        F.coalesce(F.when(F.col("app_year") > 0, F.col("year") - F.col("app_year")), F.lit(0)).alias("lag"),
        F.col("assignee").isNotNull().cast("int").alias("has_assignee"),
        F.when(complete, F.coalesce("n", F.lit(0))).cast("double").alias("target"),
        _held_out("patent").alias("held_out"),
    )


def times_cited_forecast(edges: DataFrame, attrs: DataFrame) -> DataFrame:
    """``(patent, grant_year, predicted, actual, held_out)`` from a Poisson GLM.

    The model is fit on patents whose five years are covered and not held
    out; ``actual`` is NULL where the five years are not covered yet.
    """
    frame = materialize(forecast_frame(edges, attrs), "forecast_frame")
    pipe = Pipeline(stages=[
        OneHotEncoder(inputCols=["cat_f"], outputCols=["cat_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["cat_v", "us", "log_claims", "log_refs", "lag", "has_assignee", "grant_year"],
                        outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="target", maxIter=50, regParam=0.01),
    ])
    train = frame.where(F.col("target").isNotNull() & ~F.col("held_out"))
    model = pipe.fit(train)
    return model.transform(frame).select(
        "patent", "grant_year", F.col("prediction").alias("predicted"), F.col("target").alias("actual"), "held_out"
    )


# Category inference.

def category_votes(edges: DataFrame, cats: DataFrame) -> DataFrame:
    """``(patent, side, cat, votes)``: categories of each patent's known citation neighbours.

    ``side`` is 'cites' for neighbours the patent cites and 'cited_by' for
    those citing it. Votes for a cited patent are counted per (cited,
    category) with partial aggregation, so a hot cited patent ends with one
    row per category.
    """
    pairs = edges.select("citing", "cited").distinct()
    known = cats.where(F.col("cat").isNotNull())
    cited_by = (
        pairs.join(known.select(F.col("patent").alias("citing"), "cat"), "citing")
        .groupBy(F.col("cited").alias("patent"), "cat").agg(F.count(F.lit(1)).alias("votes"))
        .withColumn("side", F.lit("cited_by"))
    )
    cites = (
        pairs.join(known.select(F.col("patent").alias("cited"), "cat"), "cited")
        .groupBy(F.col("citing").alias("patent"), "cat").agg(F.count(F.lit(1)).alias("votes"))
        .withColumn("side", F.lit("cites"))
    )
    return cited_by.unionByName(cites)


def category_model(edges: DataFrame, cats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes tables from patents of known category.

    ``prior``: ``(cat, log_prior)``. ``likelihood``: ``(cat, side, ncat,
    log_p)``, the log share of a category-``cat`` patent's neighbours on
    ``side`` that have category ``ncat`` (add-one smoothed). Both are
    bounded by the number of categories squared.
    """
    known = cats.where(F.col("cat").isNotNull())
    n_cats = known.select("cat").distinct()
    prior = known.groupBy("cat").agg(F.count(F.lit(1)).alias("n"))
    total = prior.agg(F.sum("n")).first()[0]
    prior = prior.select("cat", F.log(F.col("n") / F.lit(total)).alias("log_prior"))
    votes = category_votes(edges, known).join(known.select("patent", F.col("cat").alias("own")), "patent")
    counts = votes.groupBy(F.col("own").alias("cat"), "side", F.col("cat").alias("ncat")).agg(F.sum("votes").alias("n"))
    # Every combination takes part, also those that were never seen.
    cats_list = [r["cat"] for r in n_cats.collect()]
    grid = prior.select("cat", F.explode(F.array(F.lit("cites"), F.lit("cited_by"))).alias("side"))
    grid = grid.select("cat", "side", F.explode(F.array(*map(F.lit, cats_list))).alias("ncat"))
    smoothed = grid.join(counts, ["cat", "side", "ncat"], "left").withColumn("n", F.coalesce("n", F.lit(0)) + 1)
    sums = smoothed.groupBy("cat", "side").agg(F.sum("n").alias("t"))
    likelihood = smoothed.join(sums, ["cat", "side"]).select(
        "cat", "side", "ncat", F.log(F.col("n") / F.col("t")).alias("log_p"))
    return bounded_broadcast(prior, 1000), bounded_broadcast(likelihood, 100_000)


def _classify(votes: DataFrame, prior: DataFrame, likelihood: DataFrame) -> DataFrame:
    """Most likely category of each voted patent; ties to the smaller category."""
    scored = (
        votes.join(likelihood.withColumnRenamed("cat", "c").withColumnRenamed("ncat", "cat"), ["side", "cat"])
        .groupBy("patent", "c").agg(F.sum(F.col("votes") * F.col("log_p")).alias("ll"),
                                    F.sum("votes").alias("n_votes"))
        .join(prior.withColumnRenamed("cat", "c"), "c")
        .withColumn("score", F.col("ll") + F.col("log_prior"))
    )
    w = Window.partitionBy("patent").orderBy(F.desc("score"), F.asc("c"))
    return (
        scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
        .select("patent", F.col("c").alias("cat"), "n_votes", F.col("score").alias("log_score"))
    )


def category_from_citations(edges: DataFrame, attrs: DataFrame, classes: DataFrame) -> DataFrame:
    """Inferred category of every patent without a known one that has categorized neighbours.

    Patents counted: those with a current line whose class has no category,
    and cited or citing numbers with no current line at all.
    """
    cats = materialize(category_of(attrs, classes), "categories")
    prior, likelihood = category_model(edges, cats)
    known = cats.where(F.col("cat").isNotNull()).select("patent")
    votes = category_votes(edges, cats).join(known, "patent", "left_anti")
    return _classify(votes, prior, likelihood)


def category_holdout_accuracy(edges: DataFrame, attrs: DataFrame, classes: DataFrame) -> DataFrame:
    """Share of held-out known categories recovered, with the majority-class baseline."""
    cats = category_of(attrs, classes)
    hidden = cats.where(F.col("cat").isNotNull() & _held_out("patent"))
    visible = cats.join(hidden.select("patent"), "patent", "left_anti")
    prior, likelihood = category_model(edges, visible)
    votes = category_votes(edges, visible).join(hidden.select("patent"), "patent", "left_semi")
    guessed = _classify(votes, prior, likelihood).join(hidden.select("patent", F.col("cat").alias("truth")), "patent")
    majority = visible.where(F.col("cat").isNotNull()).groupBy("cat").count().orderBy(F.desc("count")).first()["cat"]
    return guessed.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("cat") == F.col("truth")).cast("double")).alias("accuracy"),
        F.avg((F.col("truth") == F.lit(majority)).cast("double")).alias("baseline"),
    )


# Link prediction.

def link_candidates(edges: DataFrame, attrs: DataFrame, classes: DataFrame, train_until: int,
                    k: int = 20) -> DataFrame:
    """``(patent, candidate, score, rank)`` for patents granted after ``train_until``.

    Only citations made by patents granted up to ``train_until`` are used.
    A candidate scores the share of its class's citations it received (by
    citing patents of the new patent's class) or the share of citations to
    the new patent's assignee's patents it received, whichever is greater.
    The ``k`` best of each share therefore hold the ``k`` best of both.
    """
    years = attrs.where(F.col("year").isNotNull())
    old = years.where(F.col("year") <= train_until)
    new = years.where(F.col("year") > train_until).select("patent", "nclass", "assignee")
    train = edges.join(old.select(F.col("patent").alias("citing"), F.col("nclass").alias("citing_class")), "citing")
    # Written, so that the citations are read and joined once for classes and assignees.
    train = materialize(train.groupBy("citing_class", F.col("cited").alias("candidate")).agg(F.count(F.lit(1)).alias("n")), "citations_by_class")
    class_counts = train.where(F.col("citing_class").isNotNull())
    class_total = class_counts.groupBy("citing_class").agg(F.sum("n").alias("t"))
    by_class = class_counts.join(class_total, "citing_class").withColumn("s", F.col("n") / F.col("t"))
    class_top = _top_k(by_class, "citing_class", [F.desc("s"), F.asc("candidate")], k).select(
        F.col("citing_class").alias("nclass"), "candidate", F.col("s").alias("class_score"))
    class_top = bounded_broadcast(class_top)
    owners = old.where(F.col("assignee").isNotNull()).select(F.col("patent").alias("candidate"), "assignee")
    received = train.groupBy("candidate").agg(F.sum("n").alias("n"))
    owner_counts = received.join(owners, "candidate")
    owner_total = owner_counts.groupBy("assignee").agg(F.sum("n").alias("t"))
    by_owner = owner_counts.join(owner_total, "assignee").withColumn("s", F.col("n") / F.col("t"))
    owner_top = _top_k(by_owner, "assignee", [F.desc("s"), F.asc("candidate")], k).select(
        "assignee", "candidate", F.col("s").alias("owner_score"))
    from_class = new.join(class_top, "nclass").select("patent", "candidate", "class_score")
    from_owner = new.join(owner_top, "assignee").select("patent", "candidate", "owner_score")
    scored = (
        from_class.join(from_owner, ["patent", "candidate"], "full_outer")
        .select("patent", "candidate",
                F.greatest("class_score", "owner_score").alias("score"))
    )
    w = Window.partitionBy("patent").orderBy(F.desc("score"), F.asc("candidate"))
    return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def citation_link_prediction(edges: DataFrame, attrs: DataFrame, classes: DataFrame, k: int = 20) -> DataFrame:
    """Candidates for every patent of the newest grant year, from all earlier years."""
    attrs = materialize(attrs.select("patent", "year", "nclass", "assignee"), "patent_attributes")
    _, last = real_years(attrs, "year")
    return link_candidates(edges, attrs, classes, last - 1, k)


def link_prediction_recall(edges: DataFrame, predictions: DataFrame) -> DataFrame:
    """Recall of the predictions: share of the predicted patents' actual citations listed."""
    truth = edges.join(predictions.select("patent").distinct().withColumnRenamed("patent", "citing"), "citing")
    truth = truth.select("citing", "cited").distinct()
    listed = predictions.select(F.col("patent").alias("citing"), F.col("candidate").alias("cited"), F.lit(1).alias("hit"))
    return truth.join(listed, ["citing", "cited"], "left").agg(
        F.count(F.lit(1)).alias("n_true"), F.sum(F.coalesce("hit", F.lit(0))).alias("n_hit")
    ).withColumn("recall", F.col("n_hit") / F.col("n_true"))
