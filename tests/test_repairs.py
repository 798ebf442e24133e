"""Results that must not depend on how long a chain is or how many groups there are, and name keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from citeflow.functions.text import cluster_key_text
from citeflow.operators import approx, graph, linked, models
from citeflow.sources.lines import read_citations


def test_long_chain_is_one_component(spark):
    g = spark.range(1, 400).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    rows = graph.connected_components(g).collect()
    assert len(rows) == 400 and {(r["component"], r["size"]) for r in rows} == {(1, 400)}


def test_every_small_group_is_counted_exactly(spark):
    df = spark.range(36_000).select((F.col("id") % 12_000).alias("k"), F.col("id").alias("v"))
    df = df.union(df).union(spark.sql("SELECT CAST(NULL AS BIGINT), 5L"))
    out = approx.approx_distinct(df, "k", "v", "n")
    assert out.count() == 12_001
    assert out.where("n != 3").collect() == [(None, 1)]


def test_spread_of_counts_beyond_32_bits(spark):
    # Made-up counts: squaring four billion does not fit 64-bit integers.
    pairs = spark.createDataFrame([(1, 7, 4_000_000_000), (1, 8, 4_000_000_000)], "cited long, cls long, n long")
    assert abs(linked._spread(pairs, "cited", "cls", "g").first()["g"] - 0.5) < 1e-12


def test_name_keys():
    assert cluster_key_text("Nokia Corporation of America") == "nokia corp of america"
    assert cluster_key_text("A Company of Friends") == "a co of friends"
    assert cluster_key_text("Bayer, a corporation of Germany") == "bayer"
    assert cluster_key_text("ハード工業") != cluster_key_text("バード工業")
    assert cluster_key_text("Société Générale") == cluster_key_text("SOCIETE GENERALE")
    assert cluster_key_text("***") == "***" and cluster_key_text(" ") == ""


def test_a_few_misdated_rows_are_no_year(spark):
    df = spark.range(5000).select(F.when(F.col("id") < 2, 2000).otherwise(1990 + F.col("id") % 10).alias("y"))
    assert models.real_years(df, "y") == (1990, 1999)


def test_citations_with_another_separator(spark, scratch_dir):
    spark.createDataFrame([("1;2;3",), ("4",)], "value string").coalesce(1).write.text(f"{scratch_dir}/t")
    rows = read_citations(spark, f"{scratch_dir}/t", "text", sep=";").select("citing", "cited").collect()
    assert sorted(map(tuple, rows)) == [("1", "2;3"), ("4", "")]
