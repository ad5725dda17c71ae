"""What a document's structure string tells about it.

``schema_of_variant`` names all keys and kinds of a document in one string.
Log records come from programs, so many share their structure. What depends on
the structure alone is worked out once per distinct string of a batch, not by
opening each document.

Elements of a list are merged in that string, which can hide kinds that do not
go together and integers beside other numbers. ``structure`` is null for such
documents; they have to be opened. Nulls beside another kind in a list are left
out, as they decide nothing. Keys that differ only in case stay apart because
the jobs' sessions are case-sensitive (``session.JOB_CONF``).
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from auditflow.sources.schemas import PLACEHOLDER, Field, TableSchema, quote_part

_TOKEN = re.compile(r"(?:(`(?:[^`]|``)*`|\w+): )?(?:(OBJECT|ARRAY)<|([A-Z]+)(?:\(\d+,\d+\))?)|>")
_KINDS = {"VOID": "null", "STRING": "string", "BOOLEAN": "boolean",
          "BIGINT": "integer", "INT": "integer", "SMALLINT": "integer", "TINYINT": "integer"}
NODES = "array<struct<parts:array<string>,alevel:int,kind:string>>"


def structure(payload: str) -> Column:
    """The structure string of column ``payload``; null if it hides something."""
    return F.expr(f"transform(array(schema_of_variant(`{payload}`)), t -> CASE WHEN contains(t, 'VARIANT') OR "
                  "(contains(t, 'DECIMAL') OR contains(t, 'DOUBLE') OR contains(t, 'FLOAT')) "
                  "AND t RLIKE 'ARRAY<.*(DECIMAL|DOUBLE|FLOAT)' THEN NULL ELSE t END)[0]")


def parse(text: str) -> tuple:
    """A structure string as ``(kind, members)``: by key for an object, the
    merged element under ``None`` for a list."""
    top: dict = {}
    above = [top]
    for token in _TOKEN.finditer(text):
        if token[0] == ">":
            above.pop()
            continue
        name, opened, scalar = token.groups()
        if name and name[0] == "`":
            name = name[1:-1].replace("``", "`")
        members: dict = {}
        above[-1][name] = (opened.lower() if opened else _KINDS.get(scalar, "number"), members)
        if opened:
            above.append(members)
    return top[None]


def nodes(text: str) -> list[tuple]:
    """``walk.shape_nodes`` of the documents with this structure."""
    found, todo = [], [((), 0, parse(text))]
    while todo:
        parts, level, (kind, members) = todo.pop()
        if parts:
            found.append((parts, level, kind))
        todo += [(parts, level + 1, value) if kind == "array" else ((*parts, name), 0, value)
                 for name, value in members.items()]
    return found


def findings(text: str, schema: TableSchema) -> dict | None:
    """What ``conform`` finds in the documents with this structure; ``None``
    where it depends on a value: a string may be a valid boolean."""
    unknown: list[str] = []
    mismatch: list[dict] = []
    open_question = False

    def check_members(members: dict, children: list[Field], prefix: str) -> None:
        names = {child.name for child in children} or {PLACEHOLDER}
        unknown.extend(prefix + quote_part(name) for name in members if name not in names)
        for child in children:
            if child.name in members:
                check(members[child.name], child, child.repeated)

    def check(value: tuple, field: Field, as_list: bool) -> None:
        nonlocal open_question
        kind, members = value
        if kind == "null":
            return
        if as_list and kind == "array":
            for element in members.values():
                check(element, field, False)
        elif not as_list and field.is_record and kind == "object":
            check_members(members, field.children, field.path + ".")
        elif as_list or field.is_record or kind not in _ACCEPTED[field.field_type]:
            mismatch.append({"path": field.path, "kind": kind})
            open_question |= not as_list and field.field_type == "BOOLEAN" and kind == "string"

    check_members(parse(text)[1], schema.fields, "")
    return None if open_question else {"unknown": unknown, "mismatch": mismatch}


_ACCEPTED = {"STRING": {"string", "boolean", "integer", "number"}, "BOOLEAN": {"boolean"},
             "INTEGER": {"integer"}, "FLOAT": {"integer", "number"}}


def per_structure(compute: Callable, returns: str, arrow_type: pa.DataType) -> Callable:
    """A column function that applies ``compute`` to each distinct string of a
    batch; null stays null."""
    def apply(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        return pa.array([compute(text) for text in coded.dictionary.to_pylist()], arrow_type).take(coded.indices)

    return F.arrow_udf(apply, returns)


def structure_nodes(text: Column) -> Column:
    def rows(one: str) -> list[dict]:
        return [{"parts": parts, "alevel": level, "kind": kind} for parts, level, kind in nodes(one)]

    node = pa.struct([("parts", pa.list_(pa.string())), ("alevel", pa.int32()), ("kind", pa.string())])
    return per_structure(rows, NODES, pa.list_(node))(text)


def structure_findings(text: Column, schema: TableSchema) -> Column:
    pair = pa.struct([("path", pa.string()), ("kind", pa.string())])
    return per_structure(
        lambda one: findings(one, schema), "struct<unknown:array<string>,mismatch:array<struct<path:string,kind:string>>>",
        pa.struct([("unknown", pa.list_(pa.string())), ("mismatch", pa.list_(pair))]))(text)
