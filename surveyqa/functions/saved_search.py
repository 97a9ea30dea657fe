"""Searches saved as JSON by the search builder of a DataTables grid.

A saved search is a tree: a group has ``logic`` (``AND`` or ``OR``) and a list of
``criteria``, each a further group or a condition with ``data`` (the column),
``condition`` and ``value``::

    {"logic": "AND", "criteria": [
        {"data": "people", "condition": "between", "value": ["1", "8"]},
        {"logic": "OR", "criteria": [
            {"data": "nets_ok", "condition": "contains", "value": ["yes"]},
            {"data": "household_id", "condition": "null"}]}]}

Values are saved as text and take the type of their column.  Searches inside
text ignore case.  A condition with ``!`` keeps exactly the rows that its plain
form leaves out, missing values included.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator

from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyqa.functions.predicates import Condition, Group

# The grid's names for conditions that compare a value; "!" before one negates it.
_OPERATORS = {
    "=": "eq", "<": "lt", "<=": "le", ">": "gt", ">=": "ge", "between": "between", "null": "empty",
    "contains": "contains", "starts": "starts_with", "ends": "ends_with",
}
_INSIDE_TEXT = ("contains", "starts_with", "ends_with")


def parse_search(saved: str, schema: T.StructType) -> Group:
    """The saved search as a :class:`Group` for a table with this schema.

    A condition whose kind was never chosen, and a group without conditions,
    count for nothing, as in the grid; an empty search keeps every row.
    Unknown columns or conditions, and values that do not fit their column,
    raise a ``ValueError`` that names them.
    """
    tree = json.loads(saved) or {"criteria": []}
    unknown = sorted({name for name in _columns(tree) if name not in schema.names})
    if unknown:
        raise ValueError(f"the search uses unknown columns: {', '.join(unknown)}")
    return _group(tree, schema)


def _columns(node: dict) -> Iterator[str]:
    if "criteria" in node:
        for part in node["criteria"]:
            yield from _columns(part)
    elif node.get("condition"):
        yield str(node.get("data"))


def _group(node: dict, schema: T.StructType) -> Group:
    logic = node.get("logic", "AND").lower()
    if logic not in ("and", "or"):
        raise ValueError(f"logic must be AND or OR, not {node['logic']!r}")
    parts = []
    for part in node["criteria"]:
        if "criteria" in part:
            inner = _group(part, schema)
            parts += [inner] if inner.parts else []
        elif part.get("condition"):
            parts.append(_condition(part, schema))
    return Group(tuple(parts), logic)


def _condition(node: dict, schema: T.StructType) -> Condition:
    name, kind = node["data"], node["condition"]
    op = _OPERATORS.get(kind.removeprefix("!"))
    if op is None:
        raise ValueError(f"unknown condition {kind!r} on column {name}")
    wanted = {"empty": 0, "between": 2}.get(op, 1)
    given = node.get("value") or []
    if len(given) < wanted:
        raise ValueError(f"condition {kind!r} on column {name} needs {wanted} value(s)")
    if op in _INSIDE_TEXT:
        values = [str(v) for v in given[:wanted]]
    else:
        values = [_typed(v, name, schema[name].dataType) for v in given[:wanted]]
    value = tuple(values) if op == "between" else next(iter(values), None)
    return Condition(name, op, value, ignore_case=op in _INSIDE_TEXT, negate=kind.startswith("!"))


def _typed(value: object, name: str, t: T.DataType) -> object:
    """A saved value as the type of its column."""
    text = str(value)
    try:
        if isinstance(t, T.IntegralType):
            return int(text) if text.strip().lstrip("+-").isdecimal() else float(text)
        if isinstance(t, T.NumericType):
            return float(text)
        if isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            # Cast by Spark, so that a time without a zone stays without one.
            return F.lit(dt.datetime.fromisoformat(text).isoformat()).cast(t)
        if isinstance(t, T.BooleanType):
            return {"true": True, "false": False}[text.lower()]
    except (ValueError, KeyError):
        raise ValueError(f"{text!r} does not fit column {name} ({t.simpleString()})") from None
    return text
