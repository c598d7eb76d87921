"""JSON payload access with exact type checks.

Responses are parsed once into a ``VARIANT`` with ``try_parse_json`` (NULL for
text that is not JSON). The variant keeps JSON types: integers report
``BIGINT``, numbers with a fraction or exponent report ``DECIMAL`` or
``DOUBLE`` (so ``1.0`` is not an integer), JSON ``null`` reports ``VOID`` and an
absent path is SQL NULL. Type checks read ``schema_of_variant`` of the value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


END = "end of payload"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects repeat a key, as most readers do; the last value counts.

    Spark takes this from the session only, when the text is parsed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(text: str | Column) -> Column:
    """The JSON text as a variant; NULL for NULL or text that is not one JSON value.

    The parser ignores what follows a value. The text is therefore parsed as
    the first of two array elements, and the second has to be the end mark.
    """
    text = F.col(text) if isinstance(text, str) else text
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    complete = F.try_variant_get(pair, "$[1]", "string") == END
    return F.when(complete, F.try_variant_get(pair, "$[0]", "variant"))


def variant_type(variant: Column, path: str = "$") -> Column:
    """The variant type name at ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>``,
    ``ARRAY<...>``, ``VOID`` for JSON null, ...); SQL NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_kind(type_name: Column, kind: str) -> Column:
    """True when a ``variant_type`` value is of the JSON ``kind``
    (``object``, ``array``, ``string``, ``integer``, ``null``)."""
    if kind == "object":
        return type_name.startswith("OBJECT")
    if kind == "array":
        return type_name.startswith("ARRAY")
    if kind == "string":
        return type_name == "STRING"
    if kind == "integer":
        return type_name == "BIGINT"
    if kind == "null":
        return type_name == "VOID"
    raise ValueError(f"unknown JSON kind {kind!r}")


def json_kind(variant: Column, path: str = "$") -> Column:
    """The JSON kind at ``path``: ``object``, ``array``, ``string``, ``integer``,
    ``number``, ``boolean``, ``null``, or SQL NULL when the path is absent."""
    schema = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BIGINT", F.lit("integer"))
        .when(schema.startswith("DECIMAL") | (schema == "DOUBLE") | (schema == "FLOAT"), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.isNotNull(), F.lit("other"))
    )


def is_nonempty_object(variant: Column) -> Column:
    """True when the document is an object with at least one key."""
    schema = F.schema_of_variant(variant)
    return F.coalesce(schema.startswith("OBJECT<") & (schema != "OBJECT<>"), F.lit(False))


def nested_get(variant: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` cast to ``type_name``; NULL when absent or not castable."""
    return F.try_variant_get(variant, path, type_name)
