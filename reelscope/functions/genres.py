"""Genre lists in the three encodings the catalogue sites use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECTS = "array<struct<name:string>>"
_STRINGS = "array<string>"


def _json_list(col: Column, kind: str) -> Column:
    # Inside an object the parser rejects whatever follows the list, except
    # more members; inside a list it rejects those and shows other values.
    text = F.when(F.regexp_like(col, F.lit(r"^\s*\[")), col)
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {kind}", strict)["v"]
    element = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")), f"v array<{kind}>", strict)["v"]
    return F.when(F.size(element) == 1, member)


def json_object_names(col: Column) -> Column:
    """``[{"name": ...}, ...]`` to the list of names (null for a missing name).

    Null or unparsable text gives null, which explodes to no rows.
    """
    parsed = _json_list(col, _OBJECTS)
    return F.transform(parsed, lambda o: o["name"])


def json_strings(col: Column) -> Column:
    """``["a", "b"]`` to its strings; null or unparsable text gives null."""
    return _json_list(col, _STRINGS)


def slash_pieces(col: Column) -> Column:
    """``/a//b/`` to ``[a, b]``: the non-empty pieces between slashes."""
    return F.array_remove(F.split(col, "/"), "")
