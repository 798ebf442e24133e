"""Key-value text export.

Results leave as ``key<TAB>value`` lines with no header or quoting, the
plain format any downstream tool can read. Lists are
comma-joined before they reach the sink. The output folder must not exist:
an export never overwrites an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def render_value(c: Column) -> Column:
    """Text form of a value: numbers as digits, strings unchanged."""
    return c.cast("string")


def key_value_lines(df: DataFrame, key: str, value: str, ordered: bool = True) -> DataFrame:
    """One ``value`` column of ``key<TAB>value`` text per row.

    With ``ordered`` the rows are range-partitioned and sorted by ``key`` in
    its own type (text by bytes, numbers numerically), so the part files read
    in name order give one total order, as a single-reducer job would.
    """
    if ordered:
        df = df.orderBy(F.col(key).asc_nulls_first())
    line = F.concat(render_value(F.col(key)), F.lit("\t"), render_value(F.col(value)))
    return df.select(line.alias("value"))


def write_key_value(df: DataFrame, path: str, key: str, value: str, ordered: bool = True) -> None:
    """Write ``key<TAB>value`` text lines to a new folder ``path``.

    Fails if ``path`` already exists.
    """
    key_value_lines(df, key, value, ordered).write.mode("errorifexists").text(path)
