"""Conformance of free-form records to a declared table schema.

The checker is one expression tree generated from the schema, evaluated per
row inside the JVM. For a record it yields the undeclared paths it carries
and the declared paths it fills with a value of the wrong kind:

* absent or null fields, ``{}`` records and ``[]`` lists are fine;
* numbers and booleans where STRING is declared, ``"true"``/``"false"``
  where BOOLEAN is declared, and integers where FLOAT is declared are fine
  (and converted on load);
* a key not declared at its path, at any depth and inside list elements, is
  ``unknown_field``; a record declared with only the ``__unknown__``
  stand-in takes no other key;
* any other kind difference is ``type_mismatch``, which outranks
  ``unknown_field``.

Few records have to be opened for this. The record's structure string
(``schema_of_variant``, keys sorted, list elements merged) tells what the check
would find (see ``structures``), unless lists mix kinds or a string stands where
a BOOLEAN is declared. Such records take the full check, which is skipped if the
string matches a regular expression generated from the schema that admits only
structures the check would accept. The result is the same either way.

Typed rows are produced by casting the VARIANT to the schema's
``StructType``; that cast is only applied to rows the checker accepted, for
which it is exact (the cast alone would silently drop unknown fields).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions import variants as V
from auditflow.operators.structures import structure, structure_findings
from auditflow.sources.schemas import Field, TableSchema

ACCEPTED = "accepted"
UNKNOWN_FIELD = "unknown_field"
TYPE_MISMATCH = "type_mismatch"
NO_SCHEMA = "no_schema"

_FINDINGS = "struct<unknown:array<string>,mismatch:array<struct<path:string,kind:string>>>"
_EMPTY = (f"cast(named_struct('unknown', array(), 'mismatch', array()) as {_FINDINGS})")


def sql_string(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def kind_sql(v: str) -> str:
    """SQL for the JSON kind of variant expression ``v``: null, object,
    array, string, integer (fits 64 bits), number or boolean. Objects are
    recognised by a cast to an empty struct, which reads no member; only
    arrays and scalars need the (then cheap) type probe."""
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN is_variant_null({v}) THEN 'null' "
            f"WHEN try_variant_get({v}, '$', 'struct<>') IS NOT NULL THEN 'object' "
            f"ELSE CASE substring_index(schema_of_variant({v}), '<', 1) "
            "WHEN 'ARRAY' THEN 'array' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
            "WHEN 'BIGINT' THEN 'integer' WHEN 'INT' THEN 'integer' WHEN 'SMALLINT' THEN 'integer' "
            "WHEN 'TINYINT' THEN 'integer' ELSE 'number' END END")


def scalar_kind_sql(v: str) -> str:
    """SQL for the JSON kind of ``v`` where a scalar is expected: one type
    probe, cheap for scalars (an object or array there is a mismatch and
    rare)."""
    return (f"CASE substring_index(schema_of_variant({v}), '<', 1) "
            "WHEN 'VOID' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' "
            "WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
            "WHEN 'BIGINT' THEN 'integer' WHEN 'INT' THEN 'integer' WHEN 'SMALLINT' THEN 'integer' "
            "WHEN 'TINYINT' THEN 'integer' ELSE 'number' END")


def quote_key_sql(k: str) -> str:
    """SQL backquoting a path step held in ``k`` when it contains '.' or '`'."""
    return (f"CASE WHEN contains({k}, '.') OR contains({k}, '`') "
            f"THEN concat('`', replace({k}, '`', '``'), '`') ELSE {k} END")


class _Gen:
    """Writes the checker as one SQL expression (one round trip to the JVM
    however large the schema). Lambda variables get unique names."""

    def __init__(self):
        self.n = 0

    def var(self, stem: str) -> str:
        self.n += 1
        return f"{stem}{self.n}"

    def let(self, value: str, body) -> str:
        x = self.var("x")
        return f"transform(array({value}), {x} -> {body(x)})[0]"

    def mismatch(self, path: str, kind: str) -> str:
        return (f"cast(named_struct('unknown', array(), 'mismatch', "
                f"array(named_struct('path', {sql_string(path)}, 'kind', {kind}))) as {_FINDINGS})")

    def merge(self, parts: list) -> str:
        if len(parts) == 1:
            return parts[0]
        return self.merge_array(f"array({', '.join(parts)})")

    def merge_array(self, results: str) -> str:
        def body(a):
            r1, r2 = self.var("r"), self.var("r")
            return (f"named_struct('unknown', flatten(transform({a}, {r1} -> {r1}.unknown)), "
                    f"'mismatch', flatten(transform({a}, {r2} -> {r2}.mismatch)))")
        return self.let(results, body)

    def scalar(self, v: str, f: Field, kind: str) -> str:
        if f.field_type == "STRING":
            bad = f"{kind} IN ('object', 'array')"
        elif f.field_type == "BOOLEAN":
            bad = (f"NOT ({kind} = 'boolean' OR ({kind} = 'string' AND "
                   f"variant_get({v}, '$', 'string') IN ('true', 'false')))")
        elif f.field_type == "INTEGER":
            bad = f"{kind} <> 'integer'"
        elif f.field_type == "FLOAT":
            bad = f"{kind} NOT IN ('integer', 'number')"
        else:
            raise ValueError(f"unsupported field type {f.field_type}")
        return f"CASE WHEN {bad} THEN {self.mismatch(f.path, kind)} ELSE {_EMPTY} END"

    def members(self, v: str, children: list, prefix: str) -> str:
        names = [c.name for c in children] or ["__unknown__"]
        declared = "array(" + ", ".join(sql_string(n) for n in names) + ")"

        def body(m):
            k1, k2 = self.var("k"), self.var("k")
            extra = f"filter(map_keys({m}), {k1} -> NOT array_contains({declared}, {k1}))"
            quoted = f"transform({extra}, {k2} -> concat({sql_string(prefix)}, {quote_key_sql(k2)}))"
            parts = [f"cast(named_struct('unknown', {quoted}, 'mismatch', array()) as {_FINDINGS})"]
            for child in children:
                parts.append(self.value(f"try_element_at({m}, {sql_string(child.name)})", child))
            return self.merge(parts)

        return self.let(f"try_variant_get({v}, '$', 'map<string,variant>')", body)

    def element(self, e: str, f: Field) -> str:
        def body(kind):
            empty = f"{kind} IS NULL OR {kind} = 'null'"
            if f.is_record:
                inner = self.members(e, f.children, f.path + ".")
                return (f"CASE WHEN {empty} THEN {_EMPTY} WHEN {kind} = 'object' THEN {inner} "
                        f"ELSE {self.mismatch(f.path, kind)} END")
            return (f"CASE WHEN {empty} THEN {_EMPTY} WHEN {kind} IN ('object', 'array') "
                    f"THEN {self.mismatch(f.path, kind)} ELSE {self.scalar(e, f, kind)} END")

        return self.let(kind_sql(e) if f.is_record else scalar_kind_sql(e), body)

    def value(self, v: str, f: Field) -> str:
        def body(kind):
            empty = f"{kind} IS NULL OR {kind} = 'null'"
            if f.repeated:
                e = self.var("e")
                elements = (f"transform(try_variant_get({v}, '$', 'array<variant>'), "
                            f"{e} -> {self.element(e, f)})")
                return (f"CASE WHEN {empty} THEN {_EMPTY} WHEN {kind} = 'array' "
                        f"THEN {self.merge_array(elements)} ELSE {self.mismatch(f.path, kind)} END")
            if f.is_record:
                inner = self.members(v, f.children, f.path + ".")
                return (f"CASE WHEN {empty} THEN {_EMPTY} WHEN {kind} = 'object' THEN {inner} "
                        f"ELSE {self.mismatch(f.path, kind)} END")
            return (f"CASE WHEN {empty} THEN {_EMPTY} WHEN {kind} IN ('object', 'array') "
                    f"THEN {self.mismatch(f.path, kind)} ELSE {self.scalar(v, f, kind)} END")

        if f.is_record or f.repeated:
            return self.let(kind_sql(v), body)
        return f"CASE WHEN {v} IS NULL THEN {_EMPTY} ELSE {self.let(scalar_kind_sql(v), body)} END"


def findings_sql(payload: str, schema: TableSchema) -> str:
    """SQL text of ``findings`` over the SQL expression ``payload``."""
    gen = _Gen()
    raw = gen.members(payload, schema.fields, "")
    return gen.let(raw, lambda r: (f"named_struct('unknown', array_distinct({r}.unknown), "
                                   f"'mismatch', array_distinct({r}.mismatch))"))


def findings(payload: Column, schema: TableSchema, payload_name: str = "payload",
             text: Column | None = None) -> Column:
    """``struct<unknown, mismatch>`` for the decoded object in column
    ``payload_name``: distinct undeclared paths (outermost key only) and
    distinct ``(declared path, found kind)`` pairs of wrong-kind values.

    They mostly follow from the object's structure string. Where that leaves
    a question, the object is checked member by member unless it surely
    conforms. ``text`` is that string (``structures.structure``), if known."""
    del payload
    col = f"`{payload_name}`"
    told = structure_findings(structure(payload_name) if text is None else text, schema)
    return F.coalesce(told, F.expr(f"CASE WHEN {surely_conforms(col, schema)} THEN {_EMPTY} "
                                   f"ELSE {findings_sql(col, schema)} END").cast(_FINDINGS))


# Type names in a value's structure string (``schema_of_variant``) that each
# declared scalar type accepts without conversion doubts. A string where a
# BOOLEAN is declared is left to the full check ("true" passes, "maybe" not).
_PLAIN_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_INTEGERS = r"BIGINT|INT|SMALLINT|TINYINT"
_NUMBERS = _INTEGERS + r"|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\)"
_SCALAR_SHAPES = {
    "STRING": "STRING|BOOLEAN|" + _NUMBERS,
    "BOOLEAN": "BOOLEAN",
    "INTEGER": _INTEGERS,
    "FLOAT": _NUMBERS,
}


def _shape_pattern(fields: list) -> str:
    """Regex for the structure string of an object that conforms to
    ``fields`` with certainty. Keys are plain names, so a key that needs
    quoting (or is undeclared) never matches; list elements are merged in
    the structure string, and a mix of kinds there shows as VARIANT, which
    never matches either."""
    def value(f: Field) -> str:
        if f.is_record:
            elem = _shape_pattern(f.children or [Field(f.parts + ("__unknown__",), "STRING")])
        else:
            elem = f"(?:{_SCALAR_SHAPES[f.field_type]})"
        if f.repeated:
            return f"(?:VOID|ARRAY<(?:VOID|{elem})>)"
        return f"(?:VOID|{elem})"

    # Only plain names can be matched literally: the structure string quotes
    # any other name, and a record holding one is left to the full check.
    plain = [f for f in fields if _PLAIN_NAME.fullmatch(f.name)]
    if not plain:
        return "OBJECT<>"
    member = "|".join(f"{re.escape(f.name)}: {value(f)}" for f in plain)
    return f"OBJECT<(?:(?:{member})(?:, (?:{member}))*)?>"


def surely_conforms(payload: str, schema: TableSchema) -> str:
    """SQL that is true only for objects the full check would accept; a
    false result decides nothing. It reads the value's structure once
    instead of opening every level."""
    pattern = "^" + _shape_pattern(schema.fields) + "$"
    return f"schema_of_variant({payload}) RLIKE {sql_string(pattern)}"


def reason_of(found: Column) -> Column:
    return (F.when(F.size(found["mismatch"]) > 0, TYPE_MISMATCH)
            .when(F.size(found["unknown"]) > 0, UNKNOWN_FIELD)
            .otherwise(ACCEPTED))


def classify(decoded: DataFrame, schema: TableSchema, payload: str = "payload") -> DataFrame:
    """Add ``findings`` and ``reason``: decode failures keep their status,
    decoded objects get accepted, unknown_field or type_mismatch. A column
    ``structure`` saves finding out the structure again."""
    text = F.col("structure") if "structure" in decoded.columns else None
    staged = decoded.withColumn(
        "findings", F.when(F.col("status") == V.OK, findings(F.col(payload), schema, payload, text)))
    reason = F.when(F.col("status") != V.OK, F.col("status")).otherwise(reason_of(F.col("findings")))
    return staged.withColumn("reason", reason)


def classify_by_destination(decoded: DataFrame, schemas: dict, destination: str = "destination",
                            payload: str = "payload") -> DataFrame:
    """As ``classify``, with each row checked against the schema of its own
    destination (``no_schema`` when there is none). All destinations are
    checked in one pass: a ``CASE`` over the few declared destinations."""
    found = None
    for dest, schema in sorted(schemas.items()):
        branch = findings(F.col(payload), schema, payload)
        cond = F.col(destination) == dest
        found = F.when(cond, branch) if found is None else found.when(cond, branch)
    known = F.col(destination).isin(*schemas.keys()) if schemas else F.lit(False)
    staged = decoded.withColumn(
        "findings", F.when((F.col("status") == V.OK) & known, found) if found is not None
        else F.lit(None).cast(_FINDINGS))
    reason = (F.when(F.col("status") != V.OK, F.col("status"))
              .when(~known, NO_SCHEMA)
              .otherwise(reason_of(F.col("findings"))))
    return staged.withColumn("reason", reason)


def typed_row(payload: Column, schema: TableSchema) -> Column:
    """The record as a typed nested row of ``schema``. Exact for accepted
    records; do not use it for others. Those may be null here: Spark may cast
    stored records while it reads them, before they are filtered."""
    return F.try_variant_get(payload, "$", schema.ddl())


def leaf_fill(row: Column, schema: TableSchema, f: Field) -> Column:
    """True when scalar field ``f`` of the typed ``row`` holds a value; under
    a list, when at least one element holds one."""
    def walk(value: Column, parts: tuple, fields: list) -> Column:
        head = next(x for x in fields if x.name == parts[0])
        child = value[head.name]
        if len(parts) == 1:
            if head.repeated:
                return F.exists(child, lambda x: x.isNotNull())
            return child.isNotNull()
        if head.repeated:
            return F.exists(child, lambda e: walk(e, parts[1:], head.children))
        return walk(child, parts[1:], head.children)

    return F.coalesce(walk(row, f.parts, schema.fields), F.lit(False))


def scalar_fields(schema: TableSchema) -> list:
    """Declared non-record fields in declared order."""
    return [f for f in schema.flat() if not f.is_record]


__all__ = ["ACCEPTED", "UNKNOWN_FIELD", "TYPE_MISMATCH", "NO_SCHEMA", "findings", "reason_of",
           "classify", "classify_by_destination", "typed_row", "leaf_fill", "scalar_fields",
           "Field"]
