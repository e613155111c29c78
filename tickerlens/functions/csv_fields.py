"""Splitting one CSV line into its fields, as a Spark expression.

Lines of delivered quote files arrive as table rows, one per physical line,
so each line is split on its own. The split follows the standard CSV rules
(the excel dialect of Python's csv module, non-strict): a field that starts
with a double quote runs to the next closing quote, with a doubled quote
standing for one quote and any text after the closing quote kept; a quote
opened and never closed runs to the end of the line; a quote inside an
unquoted field is an ordinary character.

Each field is matched by one regular expression, so splitting runs in the
JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field (closed, with any trailing text, or open to the
# end of the line), an unquoted field, or an empty field.
# Repetitions never give back what they took: fields of any length then match
# without recursion.
FIELD = r'"[^"]*+(?:""[^"]*+)*+(?:"[^,]*|$)|[^,"][^,]*|'
_CLOSED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'


def _unquote(token: Column) -> Column:
    inner = F.replace(F.regexp_extract(token, _CLOSED, 1), F.lit('""'), F.lit('"'))
    trailing = F.regexp_extract(token, _CLOSED, 2)
    still_open = F.replace(F.substring(token, 2, 1 << 30), F.lit('""'), F.lit('"'))
    return (
        F.when(~token.startswith('"'), token)
        .when(token.rlike(_CLOSED), F.concat(inner, trailing))
        .otherwise(still_open)
    )


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line, as array<string>. A leading comma is added so
    that every field match is non-empty."""
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(",(" + FIELD + ")"), 1)
    return F.transform(tokens, _unquote)
