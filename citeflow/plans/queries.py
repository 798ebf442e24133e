"""Every job as a function of ``(spark, root)``, ``root`` being a data folder.

Each function reads the tables it needs from ``root`` (see
``citeflow.plans.tables``) and returns the result as a lazy DataFrame, so a
caller can ``explain()`` it, write it or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeflow.operators import approx as AP
from citeflow.operators import assignees as AS
from citeflow.operators import citations as C
from citeflow.operators import cleaning as K
from citeflow.operators import current as R
from citeflow.operators import graph as G
from citeflow.operators import history as H
from citeflow.operators import linked as L
from citeflow.operators import models as M
from citeflow.operators import patents as P
from citeflow.operators import technology as TG
from citeflow.operators import trends as TR
from citeflow.plans import loads as LD
from citeflow.plans import tables as T
from citeflow.session import materialize, work_dir
from citeflow.sources.lines import citation_columns, patent_columns


def _cites(spark: SparkSession, root: str) -> DataFrame:
    return citation_columns(T.cite_lines(spark, root))


def _pats(spark: SparkSession, root: str) -> DataFrame:
    return patent_columns(T.patent_lines(spark, root))


def _attrs(spark: SparkSession, root: str) -> DataFrame:
    return R.patent_attributes(T.patent_lines(spark, root))


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return L.valid_edges(T.cite_lines(spark, root))


# Sources and cleaning.

def read_citations(spark: SparkSession, root: str) -> DataFrame:
    return _cites(spark, root)


def read_patents(spark: SparkSession, root: str) -> DataFrame:
    return _pats(spark, root)


def strip_metadata_lines(spark: SparkSession, root: str) -> DataFrame:
    """The data lines of both files; the metadata lines are written to a table of their own."""
    lines = T.cite_lines(spark, root), T.patent_lines(spark, root)
    materialize(K.metadata_lines(*lines), "metadata_lines")
    return K.strip_metadata_lines(*lines)


def citation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected citation lines to a quarantine table and return it."""
    return materialize(K.citation_quarantine(T.cite_lines(spark, root)), "citation_quarantine")


def patent_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected patent lines to a quarantine table and return it."""
    return materialize(K.patent_quarantine(T.patent_lines(spark, root)), "patent_quarantine")


# The nine export jobs and the chunked country lists.

def cited_by_raw(spark: SparkSession, root: str) -> DataFrame:
    return C.cited_by_raw(_cites(spark, root))


def cited_by(spark: SparkSession, root: str) -> DataFrame:
    return C.cited_by(_cites(spark, root))


def citations_made(spark: SparkSession, root: str) -> DataFrame:
    return C.citations_made(_cites(spark, root))


def times_cited(spark: SparkSession, root: str) -> DataFrame:
    return C.times_cited(_cites(spark, root))


def count_by_country(spark: SparkSession, root: str) -> DataFrame:
    return P.count_by_country(_pats(spark, root))


def count_by_state(spark: SparkSession, root: str) -> DataFrame:
    return P.count_by_state(_pats(spark, root))


def count_by_year(spark: SparkSession, root: str) -> DataFrame:
    return P.count_by_year(_pats(spark, root))


def count_state_by_year(spark: SparkSession, root: str) -> DataFrame:
    return P.count_state_by_year(_pats(spark, root))


def patents_by_country(spark: SparkSession, root: str) -> DataFrame:
    return P.patents_by_country(_pats(spark, root))


def patents_by_country_chunked(spark: SparkSession, root: str) -> DataFrame:
    return P.patents_by_country_chunked(_pats(spark, root), n=64)


# Citation counts.

def in_degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return C.in_degree_distribution(_cites(spark, root))


def top_cited_patents(spark: SparkSession, root: str) -> DataFrame:
    return C.top_cited_patents(_cites(spark, root))


# Current patent records and trends over them.

def upsert_patents_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current record of every patent, computed in one pass over all lines."""
    return R.current_records(T.patent_lines(spark, root))


def country_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return TR.country_year_counts(_attrs(spark, root))


def country_year_rollup(spark: SparkSession, root: str) -> DataFrame:
    return TR.country_year_rollup(_attrs(spark, root))


def state_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    return TR.state_rank_by_year(_attrs(spark, root))


def cumulative_patents_by_country(spark: SparkSession, root: str) -> DataFrame:
    return TR.cumulative_patents_by_country(_attrs(spark, root))


def country_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return TR.country_share_by_year(_attrs(spark, root))


def yoy_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    return TR.yoy_growth_by_country(_attrs(spark, root))


def patents_by_class(spark: SparkSession, root: str) -> DataFrame:
    return TR.patents_by_class(_attrs(spark, root), T.patent_classes(spark, root))


def category_year_counts(spark: SparkSession, root: str) -> DataFrame:
    return TR.category_year_counts(_attrs(spark, root), T.patent_classes(spark, root))


def application_lag_by_year(spark: SparkSession, root: str) -> DataFrame:
    return TR.application_lag_by_year(_attrs(spark, root))


def claims_by_category(spark: SparkSession, root: str) -> DataFrame:
    return TR.claims_by_category(_attrs(spark, root))


# Citations with the patents at both ends.

def patent_citation_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.patent_citation_profile(_edges(spark, root), _attrs(spark, root))


def patent_generality(spark: SparkSession, root: str) -> DataFrame:
    return L.patent_generality(_edges(spark, root), _attrs(spark, root))


def patent_originality(spark: SparkSession, root: str) -> DataFrame:
    return L.patent_originality(_edges(spark, root), _attrs(spark, root))


def backward_citation_lag(spark: SparkSession, root: str) -> DataFrame:
    return L.backward_citation_lag(_edges(spark, root), _attrs(spark, root))


def forward_citation_lag(spark: SparkSession, root: str) -> DataFrame:
    return L.forward_citation_lag(_edges(spark, root), _attrs(spark, root))


def category_citation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return L.category_citation_matrix(_edges(spark, root), _attrs(spark, root), T.patent_classes(spark, root))


def country_citation_flows(spark: SparkSession, root: str) -> DataFrame:
    return L.country_citation_flows(_edges(spark, root), _attrs(spark, root))


def citations_by_citing_year(spark: SparkSession, root: str) -> DataFrame:
    return L.citations_by_citing_year(_edges(spark, root), _attrs(spark, root))


def citation_lag_distribution(spark: SparkSession, root: str) -> DataFrame:
    return L.citation_lag_distribution(_edges(spark, root), _attrs(spark, root))


def dangling_citations(spark: SparkSession, root: str) -> DataFrame:
    numbers = R.candidate_lines(T.patent_lines(spark, root)).select("patent")
    return L.dangling_citations(_edges(spark, root), numbers)


def self_citations(spark: SparkSession, root: str) -> DataFrame:
    return L.self_citations(_edges(spark, root))


def future_citations(spark: SparkSession, root: str) -> DataFrame:
    return L.future_citations(_edges(spark, root), _attrs(spark, root))


def distinct_citations_made(spark: SparkSession, root: str) -> DataFrame:
    return L.distinct_citations_made(_edges(spark, root))


def duplicate_citation_pairs(spark: SparkSession, root: str) -> DataFrame:
    return L.duplicate_citation_pairs(_edges(spark, root))


def top_cited_per_country(spark: SparkSession, root: str) -> DataFrame:
    return L.top_cited_per_country(_edges(spark, root), _attrs(spark, root))


# Loads and audits. These write their tables under a fresh folder of the
# session's checkpoint directory and return what was written.

def load_citation_edges(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "citation_edges")
    LD.load_citation_edges(T.cite_lines(spark, root), f"{out}/edges", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/edges")


def incremental_edge_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the citation lines in runs of five load years each, then the rest."""
    from pyspark.sql import functions as F

    lines = T.cite_lines(spark, root)
    out = work_dir(spark, "incremental_edges")
    years = sorted(r[0] for r in lines.select(F.year("loaded_at")).distinct().collect())
    for year in years[4::5]:
        LD.edge_load_run(spark, lines, out, upto=f"{year}-12-31 23:59:59.999999")
    LD.edge_load_run(spark, lines, out)
    return LD.committed_edges(spark, out)


def repair_citations(spark: SparkSession, root: str) -> DataFrame:
    """Load the citation lines, badly written ones included; returns the recovered citations."""
    lines = T.cite_lines(spark, root)
    out = work_dir(spark, "repaired_edges")
    LD.edge_load_run(spark, lines, out, tables=LD.REPAIRED_TABLES)
    return LD.committed_recovered(spark, out)


def patent_record_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each patent's record and return the table."""
    return materialize(H.record_history(T.patent_lines(spark, root)), "patent_history")


def upsert_patents(spark: SparkSession, root: str) -> DataFrame:
    """Merge correction files first and yearly files after, into a fresh target."""
    from pyspark.sql import functions as F

    lines = T.patent_lines(spark, root)
    target = work_dir(spark, "current_patents")
    late = F.coalesce(F.col("src_file").contains("_fix_"), F.lit(False))
    LD.merge_patent_lines(spark, lines.where(late), target)
    LD.merge_patent_lines(spark, lines.where(~late), target)
    return LD.current_patents(spark, target)


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    return LD.file_load_audit(T.cite_lines(spark, root), T.patent_lines(spark, root))


def duplicate_loads(spark: SparkSession, root: str) -> DataFrame:
    return LD.duplicate_loads(T.cite_lines(spark, root), T.patent_lines(spark, root))


# The citation graph: distinct valid pairs by value, self-pairs removed.

def _graph(spark: SparkSession, root: str) -> DataFrame:
    return G.graph_edges(_edges(spark, root))


def citation_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank(_graph(spark, root))


def citation_hits(spark: SparkSession, root: str) -> DataFrame:
    return G.hits(_graph(spark, root))


def citation_components(spark: SparkSession, root: str) -> DataFrame:
    return G.connected_components(_graph(spark, root))


def citation_cycles(spark: SparkSession, root: str) -> DataFrame:
    return G.strongly_connected(_graph(spark, root))


def citation_kcore(spark: SparkSession, root: str) -> DataFrame:
    return G.core_numbers(_graph(spark, root))


def _earlier_citations(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose cited patent was granted strictly earlier, which can form no cycle."""
    days = materialize(_attrs(spark, root).where(F.col("grant_day").isNotNull()).select("patent", "grant_day"), "grant_days")
    return (
        _graph(spark, root).join(days.select(F.col("patent").alias("src"), F.col("grant_day").alias("ds")), "src")
        .join(days.select(F.col("patent").alias("dst"), F.col("grant_day").alias("dd")), "dst")
        .where(F.col("dd") < F.col("ds"))
        .select("src", "dst", F.col("ds").alias("src_day"), F.col("dd").alias("dst_day"))
    )


def citation_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    return G.chain_depth(_earlier_citations(spark, root))


def citation_main_path(spark: SparkSession, root: str) -> DataFrame:
    return G.main_path(_earlier_citations(spark, root))


def forward_citation_reach(spark: SparkSession, root: str) -> DataFrame:
    return G.forward_reach(_graph(spark, root), generations=3)


# Citations against what could be expected, and what patents and assignees bring together.


def citation_records_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every citation with what was on record about its patents when it was loaded, written as a table."""
    found = H.citations_with_records(LD.typed_edges(T.cite_lines(spark, root)), T.patent_lines(spark, root))
    return materialize(found, "citations_with_records")


def new_technology_combinations(spark: SparkSession, root: str) -> DataFrame:
    return TG.new_technology_combinations(_graph(spark, root), _attrs(spark, root))


def patent_thickets(spark: SparkSession, root: str) -> DataFrame:
    return TG.patent_thickets(_graph(spark, root), _attrs(spark, root))


# Approximate statistics.

def approx_distinct_cited_by_year(spark: SparkSession, root: str) -> DataFrame:
    years = _attrs(spark, root).select(F.col("patent").alias("citing"), F.col("year").alias("citing_year"))
    edges = _edges(spark, root).join(years, "citing", "left")
    return AP.approx_distinct(edges, "citing_year", "cited", "n_cited")


def approx_distinct_patents_by_country(spark: SparkSession, root: str) -> DataFrame:
    from citeflow.functions.parse import int32

    pats = K.valid_patents(_pats(spark, root)).where(F.col("country").isNotNull())
    return AP.approx_distinct(pats.withColumn("number", int32("patent")), "country", "number", "n_patents")


def approx_times_cited_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return AP.quantiles(C.times_cited(_cites(spark, root)), "n_citations", [0.5, 0.9, 0.99, 0.999])


def approx_heavy_cited(spark: SparkSession, root: str) -> DataFrame:
    return AP.approx_heavy_cited(_edges(spark, root), support=0.001, error=0.0001)


def sample_patents_by_country(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    attrs = _attrs(spark, root).select("patent", "country", F.col("year").alias("grant_year"))
    return AP.hash_sample(attrs, "patent", 0.01, seed)


# Assignees.

def normalized_assignee_names(spark: SparkSession, root: str) -> DataFrame:
    return AS.normalized_names(T.assignee_names(spark, root))


def assignee_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return AS.name_conflicts(T.assignee_names(spark, root))


def assignee_patent_counts(spark: SparkSession, root: str) -> DataFrame:
    return AS.assignee_patent_counts(_attrs(spark, root), T.assignee_names(spark, root))


def top_assignees_by_citations(spark: SparkSession, root: str) -> DataFrame:
    return AS.top_assignees_by_citations(_edges(spark, root), _attrs(spark, root), T.assignee_names(spark, root))


def assignee_self_citation_share(spark: SparkSession, root: str) -> DataFrame:
    return AS.assignee_self_citation_share(_edges(spark, root), _attrs(spark, root))


def assignee_spillovers(spark: SparkSession, root: str) -> DataFrame:
    return AS.assignee_spillovers(_attrs(spark, root))


def assignee_name_clustering(spark: SparkSession, root: str) -> DataFrame:
    return AS.assignee_clusters(T.assignee_names(spark, root), _attrs(spark, root))


# Models.

def times_cited_forecast(spark: SparkSession, root: str) -> DataFrame:
    return M.times_cited_forecast(_edges(spark, root), _attrs(spark, root))


def category_from_citations(spark: SparkSession, root: str) -> DataFrame:
    return M.category_from_citations(_edges(spark, root), _attrs(spark, root), T.patent_classes(spark, root))


def citation_link_prediction(spark: SparkSession, root: str) -> DataFrame:
    return M.citation_link_prediction(_edges(spark, root), _attrs(spark, root), T.patent_classes(spark, root))
