"""SQL text fragments for DuckDB statements that state what a job returns.

They mirror the Spark expressions in ``citeflow.functions.parse`` so that a
result can be checked against an independent engine.
"""

from __future__ import annotations


def int32(c: str) -> str:
    """Strict 32-bit integer of a text column, or NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


CITING = "split_part(value, ',', 1)"
CITED = "(CASE WHEN strpos(value, ',') = 0 THEN '' ELSE substr(value, strpos(value, ',') + 1) END)"


def patent_field(i: int) -> str:
    """Field ``i`` (0-based) of a patent line, NULL past the end."""
    arr = "string_split(replace(split_part(value, chr(9), 1), '\"', ''), ',')"
    return f"(CASE WHEN len({arr}) > {i} THEN {arr}[{i + 1}] END)"


# Valid citations by value: both ends integers > 0, repeats kept.
VALID_EDGES = f"""
SELECT CAST({int32(CITING)} AS BIGINT) AS citing, CAST({int32(CITED)} AS BIGINT) AS cited
FROM cite_lines
WHERE {int32(CITING)} > 0 AND {int32(CITED)} > 0
"""

# The current line of each patent: latest loaded_at, ties to the greatest value.
CURRENT_LINES = f"""
SELECT * FROM (
  SELECT CAST({int32(patent_field(0))} AS BIGINT) AS patent, value, loaded_at, src_file,
         row_number() OVER (PARTITION BY {int32(patent_field(0))}
                            ORDER BY loaded_at DESC, value DESC, src_file DESC NULLS LAST) AS rn
  FROM patent_lines WHERE {int32(patent_field(0))} > 0
) WHERE rn = 1
"""


def _pf_int(i: int) -> str:
    return int32(patent_field(i))


# Current records with the derived attributes of ``patent_attributes``.
PATENT_ATTRIBUTES = f"""
SELECT patent,
       CASE WHEN {_pf_int(1)} > 0 THEN {_pf_int(1)} END AS year,
       {_pf_int(2)} AS grant_day,
       {_pf_int(3)} AS app_year,
       {patent_field(4)} AS country,
       {patent_field(5)} AS state,
       CAST({_pf_int(6)} AS BIGINT) AS assignee,
       {_pf_int(8)} AS claims,
       CAST({_pf_int(9)} AS BIGINT) AS nclass,
       {_pf_int(10)} AS cat
FROM ({CURRENT_LINES})
"""
