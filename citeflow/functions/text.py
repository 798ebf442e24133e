"""Text normalization for recorded names, as Arrow-batched pandas UDFs.

Spark has no Unicode compatibility normalization or full case folding, so
these run in Python, one Arrow batch at a time; everything around them
stays in Spark.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode White_Space code points: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
)
_RUNS = re.compile(f"[{WHITE_SPACE}]+")


def norm_name_text(name: str | None) -> str | None:
    """NFKC, full case folding, white-space runs to one space, trimmed."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return _RUNS.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def norm_name(names: pd.Series) -> pd.Series:
    return names.map(norm_name_text, na_action="ignore")


# Legal-form words and their short forms, compared after normalization.
LEGAL_FORMS = {
    "corporation": "corp", "incorporated": "inc", "company": "co", "limited": "ltd",
    "kabushiki kaisha": "kk", "aktiengesellschaft": "ag", "gesellschaft mit beschrankter haftung": "gmbh",
}
_TRAILING_PHRASE = re.compile(r"(,\s*|\s+)an?\s+(corporation|company)\s+of\s+.*$")
# Accents vary in spelling on Latin letters; marks of other scripts tell letters apart.
_ACCENTS = re.compile("(?<=[a-z])[\u0300-\u036f]+")
_NON_WORD = re.compile(r"[^\w ]+")


def cluster_key_text(name: str | None) -> str | None:
    """A coarser key than ``norm_name_text``: accents, punctuation and legal forms dropped.

    Trailing phrases such as ", a corporation of the state of Delaware" are
    cut and long legal forms map to their short forms. A name of nothing
    but punctuation keeps it, so only an empty name has an empty key.
    """
    n = norm_name_text(name)
    if n is None:
        return None
    whole = n
    n = _TRAILING_PHRASE.sub("", n)
    n = unicodedata.normalize("NFC", _ACCENTS.sub("", unicodedata.normalize("NFKD", n)))
    n = _NON_WORD.sub(" ", n)
    for long, short in LEGAL_FORMS.items():
        n = re.sub(rf"\b{long}\b", short, n)
    return " ".join(n.split()) or whole


@F.pandas_udf(T.StringType())
def cluster_key(names: pd.Series) -> pd.Series:
    return names.map(cluster_key_text, na_action="ignore")
