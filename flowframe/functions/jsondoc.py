"""JSON documents held in string columns.

Documents are parsed once into Spark's ``VARIANT`` type, which keeps the JSON
kind of every value, so a quoted number is told apart from an integer and a
malformed document yields nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(doc: Column) -> Column:
    """Document text to VARIANT; null when malformed."""
    return F.try_parse_json(doc)


def kind(v: Column, path: str) -> Column:
    """JSON kind at a path, as Spark names it (``BIGINT``, ``STRING``, ``OBJECT`` ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def string_at(v: Column, path: str) -> Column:
    """Text at a path when the value there is a JSON string, else null."""
    return F.when(kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def integer_at(v: Column, path: str) -> Column:
    """Integer at a path when the value there is a JSON integer within BIGINT, else null."""
    return F.when(kind(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def scalar_at(v: Column, path: str) -> Column:
    """Any scalar at a path rendered as text; null for objects, arrays and JSON null."""
    k = kind(v, path)
    return F.when(~k.startswith("OBJECT") & ~k.startswith("ARRAY") & (k != "VOID"),
                  F.try_variant_get(v, path, "string"))


def contact_fields(doc: Column) -> Column:
    """``struct<name string, tel bigint, country string>`` of a contact document.

    ``name`` only when a string, ``tel`` only when an integer (a quoted number
    is not one), ``country`` is ``$.addr.country`` as stored.
    """
    v = parse(doc)
    return F.struct(string_at(v, "$.name").alias("name"),
                    integer_at(v, "$.tel").alias("tel"),
                    string_at(v, "$.addr.country").alias("country"))


def increment_field(doc: Column, field: str, by: int = 1) -> Column:
    """Add ``by`` to a top-level integer field, keeping every other key and value.

    Documents that are malformed, or whose field is missing, null or not an
    integer, are returned unchanged.
    """
    top = F.from_json(doc, "map<string,variant>")
    bumped = F.transform_values(top, lambda k, v: F.when(
        (k == F.lit(field)) & (F.schema_of_variant(v) == "BIGINT"),
        (v.cast("bigint") + F.lit(by)).cast("variant")).otherwise(v))
    has_int = F.schema_of_variant(F.try_variant_get(parse(doc), f"$.{field}", "variant")) == "BIGINT"
    return F.when(has_int & top.isNotNull(), F.to_json(bumped)).otherwise(doc)
