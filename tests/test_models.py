"""Models on made-up data with a known signal: they must beat simple baselines on held-out rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from citeflow.operators import models as M
from citeflow.session import materialize


def _graph(spark, n=600, seed=3):
    # Made-up patents: category = patent % 3 + 1, citations mostly within a category.
    rnd = random.Random(seed)
    edges = []
    for p in range(100, 100 + n):
        for _ in range(6):
            same = rnd.random() < 0.8
            q = rnd.randrange(100, p) if p > 100 else None
            if q is None:
                continue
            if same:
                q = q - (q % 3) + (p % 3)
                if q >= p or q < 100:
                    continue
            edges.append((p, q))
    attrs = spark.createDataFrame(
        [(p, 1980 + (p - 100) // 60, p % 3 + 1, "US", 10, 1000 + p % 7, p % 3 + 1) for p in range(100, 100 + n)],
        "patent bigint, year int, nclass bigint, country string, claims int, assignee bigint, cat int",
    ).withColumn("app_year", F.col("year") - 1).withColumn("state", F.lit("CA")).withColumn("grant_day", F.lit(1))
    classes = spark.createDataFrame([(1, 1, 11, "a"), (2, 2, 21, "b"), (3, 3, 31, "c")],
                                    "nclass bigint, cat int, subcat int, title string")
    return spark.createDataFrame(edges, "citing bigint, cited bigint"), attrs, classes


def test_category_model_beats_majority_on_homophilous_graph(spark):
    edges, attrs, classes = _graph(spark)
    r = M.category_holdout_accuracy(edges, attrs, classes).first()
    assert r["n"] > 50 and r["accuracy"] > r["baseline"] + 0.3


def test_forecast_beats_mean(spark):
    edges, attrs, _ = _graph(spark)
    f = M.times_cited_forecast(edges, attrs).cache()
    mean = f.where("NOT held_out AND actual IS NOT NULL").agg(F.avg("actual")).first()[0]
    ev = f.where("held_out AND actual IS NOT NULL").agg(
        F.avg((F.col("predicted") - F.col("actual")) ** 2).alias("mse"),
        F.avg((F.lit(mean) - F.col("actual")) ** 2).alias("base")).first()
    assert ev["mse"] < ev["base"]


def test_link_prediction_recall(spark):
    edges, attrs, classes = _graph(spark)
    pred = M.citation_link_prediction(edges, attrs, classes, k=20)
    assert pred.groupBy("patent").count().agg(F.max("count")).first()[0] <= 20
    r = M.link_prediction_recall(edges, pred).first()
    # Baseline: the 20 most cited patents before the last year, for every new patent.
    last = attrs.agg(F.max("year")).first()[0]
    old = {row["patent"] for row in attrs.where(F.col("year") < last).collect()}
    new = [row["patent"] for row in attrs.where(F.col("year") == last).collect()]
    counts = {}
    for row in edges.collect():
        if row["citing"] in old:
            counts[row["cited"]] = counts.get(row["cited"], 0) + 1
    top = sorted(counts, key=lambda x: (-counts[x], x))[:20]
    base_rows = [(p, c) for p in new for c in top]
    base = spark.createDataFrame(base_rows, "patent bigint, candidate bigint")
    b = M.link_prediction_recall(edges, base).first()
    assert r["n_true"] > 0 and r["recall"] > b["recall"]


def test_link_prediction_reads_citations_once(spark):
    edges, attrs, classes = _graph(spark)
    edges = materialize(edges, "citations")
    found = M.citation_link_prediction(edges, attrs, classes)
    assert found.count() > 0
    assert not set(edges.inputFiles()) & set(found.inputFiles())
