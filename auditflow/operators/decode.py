"""Decoding of queue messages into JSON records.

Each body is checked in order: valid UTF-8, then exactly one JSON value with
only white space around it, then an object. The outcome is the ``status``
column; ``payload`` holds the decoded object (a VARIANT) only when the status
is ``ok``. Rows are never dropped here, so every message can be accounted
for downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.functions import variants as V


QUARANTINE = "quarantine"
FAIL = "fail"


def fail_on(status: F.Column, what: str) -> F.Column:
    """``status`` unchanged when it is ``ok``; otherwise stop the job with
    an error naming it (the ``on_error="fail"`` mode)."""
    return F.when(status == V.OK, status).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} refused: "), status)).cast("string"))


def decode_bodies(df: DataFrame, body: str = "data", text: bool = False,
                  on_error: str = QUARANTINE) -> DataFrame:
    """Add ``status`` and ``payload`` for the body column ``body``.

    ``body`` is binary (checked as UTF-8) or, with ``text=True``, already a
    string. The parse runs once per row: the intermediate columns are
    separate projections, which Catalyst keeps apart because they are
    expensive and used twice. With ``on_error="fail"`` a body that does not
    decode to an object stops the job instead of being marked for the
    quarantine.
    """
    body_text = F.col(body) if text else V.utf8_text(F.col(body))
    staged = (df.withColumn("_text", body_text)
              .withColumn("_items", V.wrapped_items(F.col("_text")))
              .withColumn("_scans", V.scans_clean(F.col("_text")))
              .withColumn("_first", V.first_item(F.col("_items"))))
    staged = staged.withColumn(
        "_valid", V.strict_valid(F.col("_items"), F.col("_first"), F.col("_scans")))
    staged = staged.withColumn("_value", F.when(F.col("_valid"), F.col("_first")))
    status = (F.when(F.col("_text").isNull(), V.INVALID_UTF8)
              .when(~F.col("_valid"), V.MALFORMED_JSON)
              .when(~V.is_object(F.col("_value")), V.NOT_AN_OBJECT)
              .otherwise(V.OK))
    if on_error == FAIL:
        status = fail_on(status, "message body")
    elif on_error != QUARANTINE:
        raise ValueError(f"on_error must be {QUARANTINE!r} or {FAIL!r}")
    return (staged.withColumn("status", status)
            .withColumn("payload", F.when(F.col("status") == V.OK, F.col("_value")))
            .drop("_text", "_items", "_scans", "_first", "_value", "_valid"))


def decode_messages(messages: DataFrame, keep_attribute: str | None = None,
                    target_field: str | None = None) -> DataFrame:
    """Decode message bodies; optionally copy one attribute into each record.

    The attribute copy is off by default. When ``keep_attribute`` is given,
    the value under that exact name in ``attributes`` (null when the map is
    null or lacks it) is written into the record as the top-level field
    ``target_field`` (default ``attribute_<name>``), replacing a field of
    that name.
    """
    out = decode_bodies(messages)
    if keep_attribute is None:
        return out
    target = target_field or f"attribute_{keep_attribute}"
    return out.withColumn(
        "payload", copy_attribute(F.col("payload"), F.col("attributes"), keep_attribute, target))


def copy_attribute(payload: F.Column, attributes: F.Column, name: str, target: str) -> F.Column:
    """The record with attribute ``name`` written to top-level ``target``.

    The value is looked up by exact name; a null map or a missing name gives
    a JSON null, and the field is added either way.
    """
    value = F.try_element_at(attributes, F.lit(name))
    members = V.as_map(payload)
    merged = F.map_concat(
        F.map_filter(members, lambda k, _v: k != F.lit(target)),
        F.create_map(F.lit(target), value.cast("variant")))
    return F.when(payload.isNotNull(), F.to_variant_object(merged))


def top_level_insert_id(payload) -> F.Column:
    return V.string_value(V.member(payload, "insertId"))
