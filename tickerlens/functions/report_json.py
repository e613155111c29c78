"""Outline of a stored report document, as Spark columns.

Report documents mix strings and numbers in one array, may repeat an object
key, and may hold the tokens NaN and Infinity. Spark's JSON reader folds
repeated keys and reorders variant objects, so the document text is read by
Python's json module (which keeps member order and accepts those tokens)
inside a UDF, and returned as a flat outline that the report
readers explode and filter with ordinary Spark expressions.

Outline of a body:
  top      'array', 'object' or 'other'; NULL when the body is NULL, empty or
           not JSON at all.
  entries  the top-level elements (or members, in text order, repeats kept):
             key      member key (NULL for array elements)
             kind     kind of the element: array, object, number, string, bool, null
             num      the element as double when it is a number
             item1    text of its first item when it is an array
             item2    its second item as double, when that is a number
             item3    its third item as double, when that is a number
             rec_name  text of member 基金/股票名称 when it is an object
             rec_gain  member 总涨跌百分比 as double, when that is a number
             inner    when it is an array, each of its items as
                      (kind, item1, item2, item3), for nested documents
"""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.schema import RECORD_GAIN_KEY, RECORD_NAME_KEY

from tickerlens.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


class _Number(float):
    """A JSON number that remembers how it was written."""

    text: str

    def __new__(cls, text: str, value: float):
        obj = super().__new__(cls, value)
        obj.text = text
        return obj


class _Members(list):
    """An object, as its (key, value) members in text order."""


def _number(text: str) -> _Number:
    return _Number(text, float(text))


_CONSTANTS = {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}


def load(body: str | None):
    """Parse a document, keeping member order, repeated keys and number text."""
    if body is None or body.strip() == "":
        raise ValueError("empty document")
    return json.loads(
        body,
        object_pairs_hook=_Members,
        parse_float=_number,
        parse_int=_number,
        parse_constant=lambda t: _Number(t, _CONSTANTS[t]),
    )


def kind(v) -> str:
    if isinstance(v, _Members):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, _Number):
        return "number"
    if isinstance(v, str):
        return "string"
    return "null"


def as_text(v) -> str | None:
    """A value as text: strings as they are, numbers as written, NULL for null."""
    if v is None:
        return None
    if isinstance(v, str):
        return without_halves(v)
    if isinstance(v, _Number):
        return v.text
    if isinstance(v, bool):
        return "true" if v else "false"
    return without_halves(json.dumps(_plain(v), ensure_ascii=False))


def _plain(v):
    if isinstance(v, _Members):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def as_number(v) -> float | None:
    return float(v) if isinstance(v, _Number) else None


def _item(v, i: int):
    return v[i] if isinstance(v, list) and not isinstance(v, _Members) and len(v) > i else None


def _row(v) -> dict:
    is_array = kind(v) == "array"
    return {
        "kind": kind(v),
        "item1": as_text(_item(v, 0)) if is_array else None,
        "item2": as_number(_item(v, 1)) if is_array else None,
        "item3": as_number(_item(v, 2)) if is_array else None,
    }


def _member(members: _Members, key: str):
    found = None
    for k, x in members:
        if k == key:
            found = x
    return found


def _entry(key, v) -> dict:
    e = {"key": as_text(key), "num": as_number(v), "rec_name": None, "rec_gain": None, "inner": None}
    e.update(_row(v))
    if isinstance(v, _Members):
        e["rec_name"] = as_text(_member(v, RECORD_NAME_KEY))
        e["rec_gain"] = as_number(_member(v, RECORD_GAIN_KEY))
    elif isinstance(v, list):
        e["inner"] = [_row(x) for x in v]
    return e


def without_halves(text: str) -> str:
    """A string with U+FFFD for each half of a surrogate pair that an escape left alone."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def outline(body: str | None) -> dict | None:
    try:
        doc = load(body)
    except (ValueError, RecursionError):
        return None
    if isinstance(doc, _Members):
        return {"top": "object", "entries": [_entry(k, v) for k, v in doc]}
    if isinstance(doc, list):
        return {"top": "array", "entries": [_entry(None, v) for v in doc]}
    return {"top": "other", "entries": []}


_ROW = [
    T.StructField("kind", T.StringType()),
    T.StructField("item1", T.StringType()),
    T.StructField("item2", T.DoubleType()),
    T.StructField("item3", T.DoubleType()),
]
OUTLINE_TYPE = T.StructType(
    [
        T.StructField("top", T.StringType()),
        T.StructField(
            "entries",
            T.ArrayType(
                T.StructType(
                    [T.StructField("key", T.StringType()), T.StructField("num", T.DoubleType())]
                    + _ROW
                    + [
                        T.StructField("rec_name", T.StringType()),
                        T.StructField("rec_gain", T.DoubleType()),
                        T.StructField("inner", T.ArrayType(T.StructType(_ROW))),
                    ]
                )
            ),
        ),
    ]
)

# An outline takes many times its document's memory: without Arrow, few are held at once.
document_outline = F.udf(outline, OUTLINE_TYPE, useArrow=False)
