"""Column expressions that turn raw citation and patent lines into fields.

Every expression here is a built-in Spark function, so parsing stays inside
whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer is only ASCII digits with an optional sign; \A and \z anchor the
# whole text (Java's $ would also match before a trailing newline).
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# The same with a value above zero.
POSITIVE_PATTERN = r"\A\+?0*[1-9][0-9]*\z"
# A citation line of two such numbers.
CITATION_PATTERN = r"\A\+?0*[1-9][0-9]*,\+?0*[1-9][0-9]*\z"
# A patent number that starts a data line: digits and nothing else.
DIGITS_PATTERN = r"\A[0-9]+\z"

FULL_WIDTH_DIGITS = "０１２３４５６７８９"

PATENT_EPOCH = "1960-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int32(c: Column | str) -> Column:
    """The 32-bit integer a text spells, or NULL.

    Accepts only ASCII digits with an optional leading ``+`` or ``-`` and a
    value within -2147483648..2147483647. Spaces, full-width digits, decimals
    and exponents give NULL (Spark's own cast would trim spaces).
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def positive_id(c: Column | str) -> Column:
    """``int32(c)`` as a bigint when it is greater than zero, else NULL.

    The pattern decides the sign, so that each line's number is read once.
    """
    c = _col(c)
    return F.when(c.rlike(POSITIVE_PATTERN), c.try_cast("int").cast("bigint"))


def citation_parts(value: Column | str = "value", sep: str = ",") -> tuple[Column, Column]:
    """Split a citation line at its first ``sep`` into (citing, cited) texts.

    Without one the whole line is ``citing`` and ``cited`` is ``''``. Later
    separators stay in ``cited``. Nothing is trimmed or unquoted.
    """
    value = _col(value)
    citing = F.substring_index(value, sep, 1)
    return citing, F.coalesce(F.substr(value, F.length(citing) + (len(sep) + 1)), F.lit(""))


def citation_ids(value: Column | str = "value") -> tuple[Column, Column]:
    """The two patent numbers of a line that matches ``CITATION_PATTERN``, NULL beyond 32 bits."""
    return tuple(F.substring_index(_col(value), ",", i).try_cast("int").cast("bigint") for i in (1, -1))


def loose_citation_parts(value: Column | str = "value") -> Column:
    """The parts of a badly written citation line, empty ones left out.

    Double quotes are deleted, full-width digits read as ASCII ones, and any run
    of commas, semicolons and Unicode white space separates.
    """
    plain = F.translate(_col(value), FULL_WIDTH_DIGITS + '"', "0123456789")
    return F.filter(F.split(plain, r"[,;\p{IsWhite_Space}]+"), lambda part: part != "")


def patent_field_array(value: Column | str = "value") -> Column:
    """The comma-separated fields of a patent line.

    Only the text before the first tab is read, every double quote is deleted
    first (so a quoted comma still splits), and empty fields are kept.
    """
    head = F.substring_index(_col(value), "\t", 1)
    return F.split(F.translate(head, '"', ""), ",")


def patent_first_field(value: Column | str = "value") -> Column:
    """Field 0 of a patent line (its number), without splitting the whole line.

    The same text as ``field(patent_field_array(value), 0)``. Quotes are
    deleted from this field only, which is far cheaper than from the line.
    """
    head = F.substring_index(_col(value), "\t", 1)
    return F.translate(F.substring_index(head, ",", 1), '"', "")


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line; NULL beyond the end of a short row."""
    return F.get(fields, i)


def first_field(value: Column | str = "value") -> Column:
    """The text before the first comma, or the whole text without one."""
    return F.substring_index(_col(value), ",", 1)


def grant_date(days: Column) -> Column:
    """1960-01-01 plus a day count given as text; NULL if it is not an integer."""
    return F.date_add(F.lit(PATENT_EPOCH).cast("date"), int32(days))


def valid_year(c: Column | str) -> Column:
    """A year text as an int when it is an integer > 0 (no calendar check)."""
    v = int32(c)
    return F.when(v > 0, v)
