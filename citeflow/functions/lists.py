"""Sorted, comma-joined lists per key, built without one hot task doing the sort.

A list result holds every item of its key, so a hot key (one cited patent
with a tenth of all citations, or the US with over half of all patents) is
one output row no matter what. What can be spread out is the work: items are
first grouped by ``(key, leading characters of the item)`` and each chunk is
sorted and joined in parallel. Because a shorter prefix sorts before any text
it starts, chunks in prefix order are already in global byte order, so the
final step per key only concatenates a few hundred pre-joined chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 3


def sorted_joined(
    df: DataFrame,
    key: str,
    item: str,
    out: str,
    sep: str = ",",
    drop_empty: bool = False,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """``(key, out)``: each key's ``item`` texts sorted by bytes and joined by ``sep``.

    Repeats are kept. With ``drop_empty`` empty items are left out; a key whose
    items are all empty still gets a row, with ``''``.
    """
    it = F.col(item)
    if drop_empty:
        it = F.when(it != "", it)
    chunks = (
        df.select(F.col(key).alias("_k"), it.alias("_v"))
        .groupBy("_k", F.substring("_v", 1, prefix_chars).alias("_p"))
        .agg(F.array_join(F.array_sort(F.collect_list("_v")), sep).alias("_t"))
    )
    parts = F.array_sort(F.collect_list(F.struct("_p", "_t")))
    texts = F.filter(F.transform(parts, lambda s: s["_t"]), lambda t: t != "")
    return chunks.groupBy("_k").agg(F.array_join(texts, sep).alias(out)).withColumnRenamed("_k", key)
