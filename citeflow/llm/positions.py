"""Number the rows of each group in order without bringing a group into one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeflow.functions.joins import bounded_broadcast
from citeflow.session import materialize


def same_values(left: DataFrame, right: DataFrame, columns: list[str]):
    """The join condition that ``columns`` are equal, nulls equal to nulls. ``right`` has them with a leading ``_``."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[f"_{c}"]) for c in columns], F.lit(True))


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str = "rows") -> DataFrame:
    """``rows`` with ``i``, a row's place in its group from 0 by ``order`` (nulls first), and the group's ``size``.

    The rows are sorted once across all tasks, so a large group is spread over many. Each task's run of
    a group then starts where the runs before it end; there is one small row for each run.
    """
    by = [F.col(c).asc_nulls_first() for c in group + order]
    # Equal rows may fill more than one task; the last key can part them.
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*by, "_row").sortWithinPartitions(*by, "_row")
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_row", 33)), name)
    runs = rows.groupBy(*group, "_task").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    runs = runs.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("_task").alias("_of_task"), "_first",
                       (F.sum("_n").over(whole.orderBy("_task")) - F.col("_n")).alias("_before"), F.sum("_n").over(whole).alias("size"))
    runs = materialize(runs, f"{name}_runs")
    placed = rows.join(bounded_broadcast(runs), same_values(rows, runs, group) & (rows["_task"] == runs["_of_task"]))
    own = [c for c in rows.columns if c not in ("_row", "_task")]
    return placed.select(*[rows[c] for c in own], (F.col("_row") - F.col("_first") + F.col("_before")).alias("i"), "size")
