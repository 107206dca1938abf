"""Strict JSON decoding against a declared schema.

Text is parsed into Spark's VARIANT type rather than with ``from_json``, because the jobs must distinguish
a missing key from a null value and the number 12 from the string "12".
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Randomly generated per process to avoid collisions with input data.
_END_SENTINEL = uuid.uuid4().hex


def parse_json_document(text: Column | str) -> Column:
    """Parse the entire text as one JSON value, or return null if invalid. Use at most once per ``select``."""

    def unwrap_if_complete(wrapper: Column) -> Column:
        is_complete = F.try_variant_get(wrapper, "$[1]", "string") == _END_SENTINEL
        return F.when(is_complete, F.try_variant_get(wrapper, "$[0]", "variant"))

    # The parser ignores trailing content. The sentinel is the second element only if the text is exactly one value.
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    # Use a generator so that the text is parsed once per row, however many columns and filters use it.
    return F.explode_outer(F.transform(F.array(wrapped), unwrap_if_complete))


def is_object(document: Column | str) -> Column:
    return F.try_variant_get(document, "$", "struct<any_key: string>").isNotNull()


def array_elements(document: Column | str) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return F.try_variant_get(document, "$", "array<variant>")


def has_key(document: Column | str, key: str) -> Column:
    """Check whether an object has a top-level key, even if its value is null."""
    return F.try_variant_get(document, f"$.{key}", "variant").isNotNull()


def extract_typed_fields(document: Column | str, schema: StructType) -> list[Column]:
    """Extract one column per schema field. A type mismatch yields null for that field only.

    String fields also accept numbers, cast to strings, because feeds encode timestamps both ways.
    """
    return [_extract_typed_field(document, field).alias(field.name) for field in schema]


def compact_json(value: Column | str) -> Column:
    """Serialize to JSON without whitespace, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _extract_typed_field(document: Column | str, field: StructField) -> Column:
    path = f"$.{field.name}"
    sql_type = field.dataType.simpleString()
    value = F.try_variant_get(document, path, sql_type)
    if field.dataType == StringType():
        return value
    return F.when(
        F.schema_of_variant(F.try_variant_get(document, path, "variant"))
        == sql_type.upper(),
        value,
    )
