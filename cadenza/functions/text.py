"""Text expressions: label folding, name normalisation, length limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.dates import strict_date

#: Accented vowels folded by the label grouping, and their plain letters.
#: ñ is deliberately kept (it is a different letter in Spanish).
ACCENTED = "áéíóúü"
PLAIN = "aeiouu"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_label(c: Column | str) -> Column:
    """Lower-case (Unicode) and strip the accents of á é í ó ú ü; keep spaces and ñ."""
    return F.translate(F.lower(_c(c)), ACCENTED, PLAIN)


def normalise_name(c: Column | str) -> Column:
    """Trim white space at both ends, collapse inner runs to one space, lower-case."""
    collapsed = F.regexp_replace(_c(c), r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def rtrim_spaces(c: Column | str) -> Column:
    """Remove trailing U+0020 spaces only (tabs and other blanks stay)."""
    return F.rtrim(_c(c))


def over_limit(c: Column | str, limit: int) -> Column:
    """True when the text, without trailing spaces, has more than ``limit``
    characters (code points); NULL never violates."""
    return F.coalesce(F.char_length(rtrim_spaces(c)) > F.lit(limit), F.lit(False))


def cut_to_limit(c: Column | str, limit: int) -> Column:
    """The store's insert rule: text that fits once trailing spaces are removed
    is cut to ``limit`` characters; longer text is left unchanged."""
    col = _c(c)
    return F.when(over_limit(col, limit), col).otherwise(F.substring(col, 1, limit))


def parse_text(c: Column | str, to: T.DataType) -> Column:
    """The value of type ``to`` that a text names, or NULL.

    The whole text must name it: spaces, units or a decimal comma are no part of a
    number, and a number must fit its type.  Booleans are true, false, on and off.
    """
    col = _c(c)
    if isinstance(to, T.StringType):
        return col
    if isinstance(to, T.DateType):
        return strict_date(col)
    if isinstance(to, T.BooleanType):
        return F.when(col.isin("true", "on"), True).when(col.isin("false", "off"), False)
    if isinstance(to, T.IntegralType):
        return F.when(col.rlike("^[+-]?[0-9]+$") & ~col.endswith("\n"), col.try_cast(to))
    if isinstance(to, T.DoubleType):
        shaped = col.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$") & ~col.endswith("\n")
        number = F.when(shaped, col.try_cast(to))
        return F.when(F.abs(number) < float("inf"), number)
    raise TypeError(f"no text form is known for {to.simpleString()}")
