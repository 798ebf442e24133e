"""The nine export jobs: read a line table, compute, write ``key<TAB>value`` text.

Run one with::

    python -m citeflow.plans.jobs times_cited /data/cite_lines.parquet /out/times_cited

The input may be a Parquet line table or, with ``--text``, raw text files.
The output folder must not exist; lines are written in ascending key order
(text keys by bytes, years numerically) across part files read in name order.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from citeflow.operators import citations as C
from citeflow.operators import patents as P
from citeflow.sources.lines import citation_columns, patent_columns, read_lines
from citeflow.sources.sinks import write_key_value


@dataclass(frozen=True)
class Job:
    parse: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]
    key: str
    value: str


JOBS: dict[str, Job] = {
    "cited_by_raw": Job(citation_columns, C.cited_by_raw, "cited", "citing_patents"),
    "cited_by": Job(citation_columns, C.cited_by, "cited", "citing_patents"),
    "citations_made": Job(citation_columns, C.citations_made, "citing", "n_citations"),
    "times_cited": Job(citation_columns, C.times_cited, "cited", "n_citations"),
    "count_by_country": Job(patent_columns, P.count_by_country, "country", "n_patents"),
    "count_by_state": Job(patent_columns, P.count_by_state, "state", "n_patents"),
    "count_by_year": Job(patent_columns, P.count_by_year, "grant_year", "n_patents"),
    "count_state_by_year": Job(patent_columns, P.count_state_by_year, "grant_year", "n_patents"),
    "patents_by_country": Job(patent_columns, P.patents_by_country, "country", "patents"),
}


def compute_job(name: str, lines: DataFrame) -> DataFrame:
    """The result of job ``name`` over a line table, as a DataFrame."""
    job = JOBS[name]
    return job.compute(job.parse(lines))


def run_job(spark: SparkSession, name: str, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Run job ``name`` from ``input_path`` into the new folder ``output_path``."""
    job = JOBS[name]
    result = compute_job(name, read_lines(spark, input_path, fmt))
    write_key_value(result, output_path, job.key, job.value, ordered=True)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--text", action="store_true", help="read raw text files instead of Parquet")
    args = parser.parse_args(argv)
    from citeflow.session import build_session

    spark = build_session(f"citeflow-{args.job}")
    run_job(spark, args.job, args.input, args.output, "text" if args.text else "parquet")


if __name__ == "__main__":
    main()
