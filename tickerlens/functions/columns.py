"""Reusable column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlens import schema as S

# Largest finite 32-bit float; decimal text beyond it is treated as unreadable.
FLOAT_MAX = 3.4028234663852886e38

_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE = r"^[+-]?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_gain(pct: str | Column = S.CHANGE_PCT) -> Column:
    """A rise: strictly positive percent change. NULL and NaN are not gains."""
    p = col(pct)
    return (p > 0) & ~F.isnan(p)


def gain_pct(pct: str | Column = S.CHANGE_PCT) -> Column:
    """The percent change where it is a gain, NULL otherwise (for sums)."""
    return F.when(is_gain(pct), col(pct))


def not_nan(x: str | Column) -> Column:
    """The value, with NaN turned into NULL so that aggregates skip it."""
    c = col(x)
    return F.when(~F.isnan(c), c)


def usable(x: str | Column) -> Column:
    """True where a measure is neither NULL nor NaN."""
    c = col(x)
    return c.isNotNull() & ~F.isnan(c)


def ranking_order(measure: str, name: str = S.NAME) -> list[Column]:
    """Report order: measure descending with NULL last, then name ascending with NULL last."""
    return [F.col(measure).desc_nulls_last(), F.col(name).asc_nulls_last()]


def parse_int(text: str | Column) -> Column:
    """A whole number in int range after trimming spaces, else NULL."""
    t = F.trim(col(text))
    return F.when(t.rlike(_WHOLE), t.try_cast("int"))


def parse_float(text: str | Column) -> Column:
    """A decimal read as float after trimming spaces.

    'NaN' reads as NaN; anything else that is not a decimal number, or lies
    beyond the float range, reads as NULL.
    """
    t = F.trim(col(text))
    in_range = F.abs(t.try_cast("double")) <= F.lit(FLOAT_MAX)
    # Text is converted to float directly, so it is rounded once.
    return (
        F.when(t == F.lit("NaN"), F.lit(float("nan")).cast("float"))
        .when(t.rlike(_DECIMAL) & in_range, t.try_cast("float"))
    )


def descending_text_key(text: str | Column) -> Column:
    """A string key whose binary order is the reverse of the text's order.

    Each UTF-8 byte is written as hex with every digit mirrored (0<->F), and a
    terminator above all hex digits is appended so that a prefix sorts after
    the longer text. Used to express "smallest text wins" inside a max().
    """
    mirrored = F.translate(F.hex(F.encode(col(text), "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210")
    return F.concat(mirrored, F.lit("Z"))
