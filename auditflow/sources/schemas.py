"""Declared table schemas: the ``schema_fields`` table and its tree form.

A table schema is a short list of fields (tens to hundreds), so it is
collected once and turned into a tree that generates Spark expressions and a
``StructType``. Rows never pass through here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_FIELDS = T.StructType([
    T.StructField("destination", T.StringType()),
    T.StructField("field_order", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("field_type", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Name of the child that stands in for an empty record (Parquet has no empty
# structs).
PLACEHOLDER = "__unknown__"

SCALAR_TYPES = {
    "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(),
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
}


def quote_part(name: str, special: str = ".`") -> str:
    """A key as it appears in a dotted path: backquoted when it holds a
    character of ``special``, with backquotes doubled."""
    if any(ch in name for ch in special):
        return "`" + name.replace("`", "``") + "`"
    return name


def join_path(parts, special: str = ".`") -> str:
    return ".".join(quote_part(p, special) for p in parts)


@dataclass
class Field:
    """One declared field; ``children`` only for records."""

    parts: tuple
    field_type: str
    mode: str = "NULLABLE"
    order: int = 0
    children: list = field(default_factory=list)

    @property
    def name(self) -> str:
        return self.parts[-1]

    @property
    def path(self) -> str:
        return join_path(self.parts)

    @property
    def is_record(self) -> bool:
        return self.field_type == "RECORD"

    @property
    def repeated(self) -> bool:
        return self.mode == "REPEATED"

    def element_type(self) -> T.DataType:
        if self.is_record:
            kids = self.children or [Field(self.parts + (PLACEHOLDER,), "STRING")]
            return T.StructType([T.StructField(c.name, c.spark_type()) for c in kids])
        return SCALAR_TYPES[self.field_type]

    def spark_type(self) -> T.DataType:
        elem = self.element_type()
        return T.ArrayType(elem) if self.repeated else elem


@dataclass
class TableSchema:
    """A destination's fields as a tree, in declared order."""

    fields: list

    @staticmethod
    def from_rows(rows) -> "TableSchema":
        """Build from ``(field_order, parts, field_type, mode)`` tuples; a
        child must follow its parent."""
        roots: list = []
        by_parts: dict = {}
        for order, parts, ftype, mode in sorted(rows, key=lambda r: r[0]):
            parts = tuple(parts)
            node = Field(parts, ftype, mode or "NULLABLE", order)
            by_parts[parts] = node
            parent = by_parts.get(parts[:-1]) if len(parts) > 1 else None
            if len(parts) > 1 and parent is None:
                raise ValueError(f"field {join_path(parts)} has no declared parent")
            (parent.children if parent else roots).append(node)
        return TableSchema(roots)

    def flat(self) -> list:
        out = []

        def visit(fields):
            for f in fields:
                out.append(f)
                visit(f.children)

        visit(self.fields)
        return out

    def struct_type(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type()) for f in self.fields])

    def ddl(self) -> str:
        """The row type as SQL type text, every field name backquoted."""
        return ddl(self.struct_type())

    def find(self, parts) -> Field | None:
        parts = tuple(parts)
        for f in self.flat():
            if f.parts == parts:
                return f
        return None

    def __len__(self) -> int:
        return len(self.flat())


def ddl(dtype: T.DataType) -> str:
    """SQL type text of ``dtype`` with backquoted field names, so names
    holding dots, slashes or ``@`` survive."""
    if isinstance(dtype, T.StructType):
        inner = ",".join("`" + f.name.replace("`", "``") + "`:" + ddl(f.dataType)
                         for f in dtype.fields)
        return f"struct<{inner}>"
    if isinstance(dtype, T.ArrayType):
        return f"array<{ddl(dtype.elementType)}>"
    return dtype.simpleString()


def read_schema_fields(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA_FIELDS).parquet(path)


def declared_schema(schema_fields: DataFrame, destination: str) -> TableSchema:
    """Collect one destination's declared fields (a schema, not data)."""
    rows = (schema_fields.filter(F.col("destination") == destination)
            .select("field_order", "path", "field_type", "mode")
            .dropDuplicates(["path"]).collect())
    return TableSchema.from_rows(
        [(r.field_order, r.path.split("."), r.field_type, r.mode) for r in rows])


def declared_schemas(schema_fields: DataFrame) -> dict:
    """Every destination's declared schema, keyed by destination name."""
    rows = (schema_fields.select("destination", "field_order", "path", "field_type", "mode")
            .dropDuplicates(["destination", "path"]).collect())
    grouped: dict = {}
    for r in rows:
        grouped.setdefault(r.destination, []).append(
            (r.field_order, r.path.split("."), r.field_type, r.mode))
    return {dest: TableSchema.from_rows(items) for dest, items in grouped.items()}
