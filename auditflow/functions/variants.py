"""Column expressions over JSON bodies held as Spark VARIANT values.

Bodies are parsed once into VARIANT; every later step navigates the binary
value inside the JVM. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decode outcomes, in the order they are checked.
OK = "ok"
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"

def utf8_text(data: Column) -> Column:
    """The body as text, or null when its bytes are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def wrapped_items(text: Column) -> Column:
    """The text parsed inside ``[ ]``: an array holding exactly one element
    when the text is one JSON value (see ``strict_valid``)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def scans_clean(text: Column) -> Column:
    """True when the text scans as the value of ``{"k": }``."""
    return F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}"))).isNotNull()


def first_item(items: Column) -> Column:
    """First element of the wrapped parse (SQL null when there is none)."""
    return F.try_variant_get(items, "$[0]", "variant")


def strict_valid(items: Column, first: Column, scans: Column) -> Column:
    """Exactly one JSON value with only white space around it.

    Spark's JSON reader stops after the first complete value and ignores
    what follows, so two checks close that gap: the text wrapped in ``[ ]``
    must hold exactly one element (trailing text other than a leading ``]``
    breaks the array), and the text placed as the value of ``{"k": }`` must
    scan cleanly (a leading ``]`` breaks the object). The key scan skips
    values without building them, so it costs less than a second parse. A
    JSON null second element is a variant null, not SQL NULL, so the
    one-element test copies nothing out.
    """
    second = F.try_variant_get(items, "$[1]", "variant")
    return items.isNotNull() & first.isNotNull() & second.isNull() & scans


def is_object(v: Column) -> Column:
    """True for a JSON object. Casting to an empty struct reads no member."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def as_map(v: Column) -> Column:
    """The object's members as ``map<string,variant>``; null for non-objects."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def string_value(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def text_value(v: Column) -> Column:
    """A JSON string as-is, JSON null (or absence) as null, anything else as
    compact JSON text."""
    return (F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
            .when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def member(v: Column, name: str) -> Column:
    """Member ``name`` of an object value (null when absent or not an object).

    A plain name is looked up by path inside the binary value; other names go
    through the member map."""
    if name.replace("_", "a").isalnum() and name.isascii():
        return F.try_variant_get(v, f"$.{name}", "variant")
    return F.try_element_at(as_map(v), F.lit(name))