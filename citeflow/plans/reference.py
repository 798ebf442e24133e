"""DuckDB statements that state what each job returns, by job name.

Each statement reads the raw tables as views named ``cite_lines``,
``patent_lines``, ``assignee_names`` and ``patent_classes``. They live beside
the Spark code they describe; this table only collects them.
"""

from citeflow.operators import assignees as AS
from citeflow.operators import citations as C
from citeflow.operators import cleaning as K
from citeflow.operators import current as R
from citeflow.operators import history as H
from citeflow.operators import linked as L
from citeflow.operators import patents as P
from citeflow.operators import technology as TG
from citeflow.operators import trends as TR
from citeflow.plans import loads as LD
from citeflow.streaming.jobs import STREAM_REFERENCE_SQL

REFERENCE_SQL = {
    "cited_by_raw": C.CITED_BY_RAW_SQL,
    "cited_by": C.CITED_BY_SQL,
    "citations_made": C.CITATIONS_MADE_SQL,
    "times_cited": C.TIMES_CITED_SQL,
    "in_degree_distribution": C.IN_DEGREE_DISTRIBUTION_SQL,
    "top_cited_patents": C.TOP_CITED_PATENTS_SQL,
    "count_by_country": P.COUNT_BY_COUNTRY_SQL,
    "count_by_state": P.COUNT_BY_STATE_SQL,
    "count_by_year": P.COUNT_BY_YEAR_SQL,
    "count_state_by_year": P.COUNT_STATE_BY_YEAR_SQL,
    "patents_by_country": P.PATENTS_BY_COUNTRY_SQL,
    "country_year_counts": TR.COUNTRY_YEAR_COUNTS_SQL,
    "country_year_rollup": TR.COUNTRY_YEAR_ROLLUP_SQL,
    "state_rank_by_year": TR.STATE_RANK_BY_YEAR_SQL,
    "cumulative_patents_by_country": TR.CUMULATIVE_PATENTS_BY_COUNTRY_SQL,
    "country_share_by_year": TR.COUNTRY_SHARE_BY_YEAR_SQL,
    "yoy_growth_by_country": TR.YOY_GROWTH_BY_COUNTRY_SQL,
    "patents_by_class": TR.PATENTS_BY_CLASS_SQL,
    "category_year_counts": TR.CATEGORY_YEAR_COUNTS_SQL,
    "application_lag_by_year": TR.APPLICATION_LAG_BY_YEAR_SQL,
    "claims_by_category": TR.CLAIMS_BY_CATEGORY_SQL,
    "patent_citation_profile": L.PATENT_CITATION_PROFILE_SQL,
    "patent_generality": L.PATENT_GENERALITY_SQL,
    "patent_originality": L.PATENT_ORIGINALITY_SQL,
    "backward_citation_lag": L.BACKWARD_CITATION_LAG_SQL,
    "forward_citation_lag": L.FORWARD_CITATION_LAG_SQL,
    "category_citation_matrix": L.CATEGORY_CITATION_MATRIX_SQL,
    "country_citation_flows": L.COUNTRY_CITATION_FLOWS_SQL,
    "citations_by_citing_year": L.CITATIONS_BY_CITING_YEAR_SQL,
    "citation_lag_distribution": L.CITATION_LAG_DISTRIBUTION_SQL,
    "dangling_citations": L.DANGLING_CITATIONS_SQL,
    "self_citations": L.SELF_CITATIONS_SQL,
    "future_citations": L.FUTURE_CITATIONS_SQL,
    "distinct_citations_made": L.DISTINCT_CITATIONS_MADE_SQL,
    "duplicate_citation_pairs": L.DUPLICATE_CITATION_PAIRS_SQL,
    "top_cited_per_country": L.TOP_CITED_PER_COUNTRY_SQL,
    "upsert_patents_snapshot": R.UPSERT_PATENTS_SQL,
    "citation_quarantine": K.CITATION_QUARANTINE_SQL,
    "patent_quarantine": K.PATENT_QUARANTINE_SQL,
    "strip_metadata_lines": K.STRIP_METADATA_LINES_SQL,
    "read_citations": K.READ_CITATIONS_SQL,
    "read_patents": K.READ_PATENTS_SQL,
    "load_citation_edges": LD.LOAD_CITATION_EDGES_SQL,
    "incremental_edge_load": LD.LOAD_CITATION_EDGES_SQL,
    "upsert_patents": R.UPSERT_PATENTS_SQL,
    "file_load_audit": LD.FILE_LOAD_AUDIT_SQL,
    "duplicate_loads": LD.DUPLICATE_LOADS_SQL,
    "assignee_patent_counts": AS.ASSIGNEE_PATENT_COUNTS_SQL,
    "top_assignees_by_citations": AS.TOP_ASSIGNEES_BY_CITATIONS_SQL,
    "assignee_self_citation_share": AS.ASSIGNEE_SELF_CITATION_SHARE_SQL,
    "assignee_spillovers": AS.ASSIGNEE_SPILLOVERS_SQL,
    "citation_records_as_of": H.CITATION_RECORDS_AS_OF_SQL,
    "new_technology_combinations": TG.NEW_TECHNOLOGY_COMBINATIONS_SQL,
    "patent_thickets": TG.PATENT_THICKETS_SQL,
    "patent_record_history": H.PATENT_RECORD_HISTORY_SQL,
    "repair_citations": LD.REPAIR_CITATIONS_SQL,
    **STREAM_REFERENCE_SQL,
}
